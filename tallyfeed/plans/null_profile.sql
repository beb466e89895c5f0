-- Per day, how many digital result rows have a NULL in each output column.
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
SELECT txn_date, 'txn_date' AS column_name, CAST(count(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS null_count FROM digital_daily GROUP BY 1
UNION ALL SELECT txn_date, 'channel', CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) FROM digital_daily GROUP BY 1
UNION ALL SELECT txn_date, 'txn_key', CAST(count(*) FILTER (WHERE txn_key IS NULL) AS BIGINT) FROM digital_daily GROUP BY 1
UNION ALL SELECT txn_date, 'txn_count', CAST(count(*) FILTER (WHERE txn_count IS NULL) AS BIGINT) FROM digital_daily GROUP BY 1
