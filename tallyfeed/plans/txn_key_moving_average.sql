-- Seven-day moving average of each channel and key's daily count.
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
)
SELECT a.txn_date, a.channel, a.txn_key, a.txn_count,
       (SELECT sum(b.txn_count) FROM digital_daily b
        WHERE b.channel IS NOT DISTINCT FROM a.channel AND b.txn_key IS NOT DISTINCT FROM a.txn_key
          AND b.txn_date BETWEEN a.txn_date - INTERVAL 6 DAY AND a.txn_date) / 7.0 AS avg_7d
FROM digital_daily a
