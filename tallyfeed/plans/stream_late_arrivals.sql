-- Per ingestion day, rows loaded after their business date.
SELECT ingestion_date, CAST(count(*) AS BIGINT) AS late_rows, min(txn_date) AS oldest_txn_date
FROM (SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date, CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS ingestion_date FROM digital_txn)
WHERE txn_date IS NOT NULL AND txn_date < ingestion_date
GROUP BY 1
