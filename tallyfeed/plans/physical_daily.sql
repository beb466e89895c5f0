-- Both branch systems and the agent network, each aggregated on its own and
-- stacked without merging.
WITH branch AS (
    SELECT 'a' AS src, * EXCLUDE (movement_id) FROM branch_txn_a
    UNION ALL
    SELECT 'b' AS src, * EXCLUDE (movement_id) FROM branch_txn_b
), branch_rows AS (
    SELECT src,
           CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
           'SUC' || CAST(txn_code AS VARCHAR) || 'SUC' AS txn_key
    FROM branch
    WHERE txn_type IN (0, 1) AND accept_code = 1
      AND ingestion_year = txn_year AND year = txn_year
), agent_rows AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
           'CB' || CAST(txn_code AS VARCHAR) || 'CB' AS txn_key
    FROM agent_txn
    WHERE status = 1 AND ingestion_year = txn_year AND year = txn_year
)
SELECT txn_date, 'SUC' AS channel, txn_key, CAST(count(*) AS BIGINT) AS txn_count
FROM branch_rows
WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
GROUP BY src, txn_date, txn_key
UNION ALL
SELECT txn_date, 'CB' AS channel, txn_key, CAST(count(*) AS BIGINT) AS txn_count
FROM agent_rows
WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
GROUP BY txn_date, txn_key
