-- Successful digital transactions per business day, trimmed channel and
-- channel/code/device key, counting only rows loaded on their business day.
WITH rows AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
           trim(channel, ' ') AS channel,
           trim(trim(channel, ' ') || CAST(txn_code AS VARCHAR) || device, ' ') AS txn_key
    FROM digital_txn
    WHERE txn_year = ingestion_year
      AND txn_month = ingestion_month
      AND txn_day = ingestion_day
      AND response_code = 0
)
SELECT txn_date, channel, txn_key, CAST(count(*) AS BIGINT) AS txn_count
FROM rows
WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
GROUP BY txn_date, channel, txn_key
