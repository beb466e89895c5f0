-- Rows per business date and load lag in days.
SELECT txn_date, CAST(date_diff('day', txn_date, ingestion_date) AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date, CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS ingestion_date FROM digital_txn)
WHERE txn_date IS NOT NULL
GROUP BY 1, 2
