-- Accepted customer operations of branch system A per business day and code.
WITH rows AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
           'SUC' || CAST(txn_code AS VARCHAR) || 'SUC' AS txn_key
    FROM branch_txn_a
    WHERE txn_type IN (0, 1) AND accept_code = 1
      AND ingestion_year = txn_year AND year = txn_year
)
SELECT txn_date, 'SUC' AS channel, txn_key, CAST(count(*) AS BIGINT) AS txn_count
FROM rows
WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
GROUP BY txn_date, txn_key
