-- Movements loaded in another year than their business date.
SELECT table_name, txn_date, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT 'branch_txn_a' AS table_name, CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date, ingestion_year, txn_year FROM branch_txn_a
    UNION ALL SELECT 'branch_txn_b', CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE), ingestion_year, txn_year FROM branch_txn_b
    UNION ALL SELECT 'agent_txn', CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE), ingestion_year, txn_year FROM agent_txn)
WHERE txn_date IS NOT NULL AND ingestion_year <> txn_year
GROUP BY 1, 2
