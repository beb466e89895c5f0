-- Repeated ids per raw transaction table.
SELECT 'digital_txn' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT txn_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT txn_id FROM digital_txn WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(DISTINCT txn_id) - count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS extra_rows
FROM digital_txn
UNION ALL
SELECT 'branch_txn_a' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT movement_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT movement_id FROM branch_txn_a WHERE movement_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(DISTINCT movement_id) - count(*) FILTER (WHERE movement_id IS NULL) AS BIGINT) AS extra_rows
FROM branch_txn_a
UNION ALL
SELECT 'branch_txn_b' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT movement_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT movement_id FROM branch_txn_b WHERE movement_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(DISTINCT movement_id) - count(*) FILTER (WHERE movement_id IS NULL) AS BIGINT) AS extra_rows
FROM branch_txn_b
UNION ALL
SELECT 'agent_txn' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT movement_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT movement_id FROM agent_txn WHERE movement_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(DISTINCT movement_id) - count(*) FILTER (WHERE movement_id IS NULL) AS BIGINT) AS extra_rows
FROM agent_txn
UNION ALL
SELECT 'debit_txn' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT txn_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT txn_id FROM debit_txn WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(DISTINCT txn_id) - count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS extra_rows
FROM debit_txn
UNION ALL
SELECT 'credit_txn' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT txn_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT txn_id FROM credit_txn WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(DISTINCT txn_id) - count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS extra_rows
FROM credit_txn
