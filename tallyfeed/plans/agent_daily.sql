-- Completed banking-agent operations per business day and code.
WITH rows AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
           'CB' || CAST(txn_code AS VARCHAR) || 'CB' AS txn_key
    FROM agent_txn
    WHERE status = 1 AND ingestion_year = txn_year AND year = txn_year
)
SELECT txn_date, 'CB' AS channel, txn_key, CAST(count(*) AS BIGINT) AS txn_count
FROM rows
WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
GROUP BY txn_date, txn_key
