-- Rows the physical catch-up publishes from its stored bookmark with run date 2024-03-01.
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
),
bm AS (SELECT coalesce(max(last_date), DATE '2023-11-30') AS b FROM feed_bookmarks WHERE feed = 'physical'),
pending AS (SELECT CAST(d AS DATE) AS txn_date FROM bm, generate_series(b + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
            WHERE b + INTERVAL 1 DAY <= DATE '2024-02-29'),
stats AS (SELECT txn_date, count(*) AS n, bool_or(coalesce(channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) OR coalesce(txn_key IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false)) AS k FROM physical_daily GROUP BY 1),
verdict AS (SELECT p.txn_date, coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed FROM pending p LEFT JOIN stats s USING (txn_date)),
first_fail AS (SELECT min(txn_date) AS f FROM verdict WHERE NOT passed),
published AS (SELECT v.txn_date FROM verdict v, first_fail WHERE first_fail.f IS NULL OR v.txn_date < first_fail.f)
SELECT r.* FROM physical_daily r JOIN published USING (txn_date)
