-- Keys carrying at least one percent of their day's counted transactions.
WITH digital_rows AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date
    FROM digital_txn
    WHERE txn_year = ingestion_year AND txn_month = ingestion_month AND txn_day = ingestion_day
), digital_daily AS (
    SELECT txn_date, trim(channel, ' ') AS channel,
           trim(trim(channel, ' ') || CAST(txn_code AS VARCHAR) || device, ' ') AS txn_key,
           CAST(count(*) AS BIGINT) AS txn_count
    FROM digital_rows
    WHERE response_code = 0 AND txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
    GROUP BY 1, 2, 3
),
totals AS (SELECT txn_date, sum(txn_count) AS day_total FROM digital_daily GROUP BY 1)
SELECT d.txn_date, d.channel, d.txn_key, d.txn_count, CAST(t.day_total AS BIGINT) AS day_total, d.txn_count / t.day_total AS share
FROM digital_daily d JOIN totals t USING (txn_date)
WHERE d.txn_count * 100 >= t.day_total
