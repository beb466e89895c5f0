-- The digital feed for 2024-01-15 alone.
WITH digital_rows AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date
    FROM digital_txn
    WHERE txn_year = ingestion_year AND txn_month = ingestion_month AND txn_day = ingestion_day
)
SELECT txn_date, trim(channel, ' ') AS channel, trim(trim(channel, ' ') || CAST(txn_code AS VARCHAR) || device, ' ') AS txn_key,
       CAST(count(*) AS BIGINT) AS txn_count
FROM digital_rows WHERE response_code = 0 AND txn_date = DATE '2024-01-15'
GROUP BY 1, 2, 3
