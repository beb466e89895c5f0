-- Daily totals for branches and agents, with distinct keys.
WITH branch AS (
    SELECT 'a' AS src, txn_year, txn_month, txn_day, txn_code, txn_type, accept_code, ingestion_year, year FROM branch_txn_a
    UNION ALL
    SELECT 'b' AS src, txn_year, txn_month, txn_day, txn_code, txn_type, accept_code, ingestion_year, year FROM branch_txn_b
), physical_daily AS (
    SELECT txn_date, 'SUC' AS channel, txn_key, CAST(count(*) AS BIGINT) AS txn_count
    FROM (SELECT src, CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
                 'SUC' || CAST(txn_code AS VARCHAR) || 'SUC' AS txn_key
          FROM branch
          WHERE txn_type IN (0, 1) AND accept_code = 1 AND ingestion_year = txn_year AND year = txn_year)
    WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
    GROUP BY src, txn_date, txn_key
    UNION ALL
    SELECT txn_date, 'CB' AS channel, txn_key, CAST(count(*) AS BIGINT) AS txn_count
    FROM (SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
                 'CB' || CAST(txn_code AS VARCHAR) || 'CB' AS txn_key
          FROM agent_txn
          WHERE status = 1 AND ingestion_year = txn_year AND year = txn_year)
    WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
    GROUP BY txn_date, txn_key
)
SELECT txn_date, channel, CAST(sum(txn_count) AS BIGINT) AS txn_count, CAST(count(DISTINCT txn_key) AS BIGINT) AS keys
FROM physical_daily GROUP BY 1, 2
