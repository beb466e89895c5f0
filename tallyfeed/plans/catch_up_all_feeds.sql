-- Outcome, published days, rejected day and bookmark of each feed after a full run on 2024-03-01.
WITH digital_rows AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date
    FROM digital_txn
    WHERE txn_year = ingestion_year AND txn_month = ingestion_month AND txn_day = ingestion_day
), digital_daily AS (
    SELECT txn_date, trim(channel, ' ') AS channel,
           trim(trim(channel, ' ') || CAST(txn_code AS VARCHAR) || device, ' ') AS txn_key,
           CAST(count(*) AS BIGINT) AS txn_count
    FROM digital_rows
    WHERE response_code = 0 AND txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
    GROUP BY 1, 2, 3
), branch AS (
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
), debit_candidates AS (
    SELECT * FROM (
        SELECT CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS txn_date,
               CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id,
               merchant_code, amount, year, month
        FROM debit_txn
        WHERE txn_group = 'COMPRA' AND environment = 'No Presente' AND date_key BETWEEN 10000101 AND 99991231
    )
    WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29' AND year = year(txn_date) AND month = month(txn_date)
),
credit_candidates AS (
    SELECT * FROM (
        SELECT CAST(try_strptime(date_key, '%Y%m%d') AS DATE) AS txn_date,
               CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id,
               merchant_code, amount, year, month
        FROM credit_txn
        WHERE txn_group = 'COMPRA' AND environment = 'No presente' AND regexp_full_match(date_key, '[0-9]{8}')
    )
    WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29' AND year = year(txn_date) AND month = month(txn_date)
),
register AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS snap_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id, merchant_name
    FROM merchant_snapshot
    WHERE year = ingestion_year
),
debit_daily AS (
    SELECT c.txn_date, r.merchant_name, CAST(count(*) AS BIGINT) AS txn_count,
           CAST(sum(c.amount) AS DECIMAL(28, 2)) AS total_amount
    FROM debit_candidates c JOIN register r ON r.snap_date = c.txn_date AND r.merchant_id = c.merchant_id
    GROUP BY c.txn_date, r.merchant_name
),
credit_daily AS (
    SELECT c.txn_date, r.merchant_name, CAST(count(*) AS BIGINT) AS txn_count,
           CAST(sum(c.amount) AS DECIMAL(28, 2)) AS total_amount
    FROM credit_candidates c JOIN register r ON r.snap_date = c.txn_date AND r.merchant_id = c.merchant_id
    GROUP BY c.txn_date, r.merchant_name
),
bm_digital AS (SELECT coalesce(max(last_date), DATE '2023-11-30') AS b FROM feed_bookmarks WHERE feed = 'digital'),
pending_digital AS (SELECT CAST(d AS DATE) AS txn_date FROM bm_digital, generate_series(b + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
                   WHERE b + INTERVAL 1 DAY <= DATE '2024-02-29'),
stats_digital AS (SELECT txn_date, count(*) AS n, bool_or(coalesce(channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) OR coalesce(txn_key IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false)) AS k FROM digital_daily GROUP BY 1),
verdict_digital AS (SELECT p.txn_date, coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed FROM pending_digital p LEFT JOIN stats_digital s USING (txn_date)),
first_fail_digital AS (SELECT min(txn_date) AS f FROM verdict_digital WHERE NOT passed),
published_digital AS (SELECT v.txn_date FROM verdict_digital v, first_fail_digital WHERE first_fail_digital.f IS NULL OR v.txn_date < first_fail_digital.f),
bm_physical AS (SELECT coalesce(max(last_date), DATE '2023-11-30') AS b FROM feed_bookmarks WHERE feed = 'physical'),
pending_physical AS (SELECT CAST(d AS DATE) AS txn_date FROM bm_physical, generate_series(b + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
                   WHERE b + INTERVAL 1 DAY <= DATE '2024-02-29'),
stats_physical AS (SELECT txn_date, count(*) AS n, bool_or(coalesce(channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) OR coalesce(txn_key IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false)) AS k FROM physical_daily GROUP BY 1),
verdict_physical AS (SELECT p.txn_date, coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed FROM pending_physical p LEFT JOIN stats_physical s USING (txn_date)),
first_fail_physical AS (SELECT min(txn_date) AS f FROM verdict_physical WHERE NOT passed),
published_physical AS (SELECT v.txn_date FROM verdict_physical v, first_fail_physical WHERE first_fail_physical.f IS NULL OR v.txn_date < first_fail_physical.f),
bm_debit_cnp AS (SELECT coalesce(max(last_date), DATE '2023-11-30') AS b FROM feed_bookmarks WHERE feed = 'debit_cnp'),
pending_debit_cnp AS (SELECT CAST(d AS DATE) AS txn_date FROM bm_debit_cnp, generate_series(b + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
                   WHERE b + INTERVAL 1 DAY <= DATE '2024-02-29'),
stats_debit_cnp AS (SELECT txn_date, count(*) AS n, true AS k FROM debit_daily GROUP BY 1),
verdict_debit_cnp AS (SELECT p.txn_date, coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed FROM pending_debit_cnp p LEFT JOIN stats_debit_cnp s USING (txn_date)),
first_fail_debit_cnp AS (SELECT min(txn_date) AS f FROM verdict_debit_cnp WHERE NOT passed),
published_debit_cnp AS (SELECT v.txn_date FROM verdict_debit_cnp v, first_fail_debit_cnp WHERE first_fail_debit_cnp.f IS NULL OR v.txn_date < first_fail_debit_cnp.f),
bm_credit_cnp AS (SELECT coalesce(max(last_date), DATE '2023-11-30') AS b FROM feed_bookmarks WHERE feed = 'credit_cnp'),
pending_credit_cnp AS (SELECT CAST(d AS DATE) AS txn_date FROM bm_credit_cnp, generate_series(b + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
                   WHERE b + INTERVAL 1 DAY <= DATE '2024-02-29'),
stats_credit_cnp AS (SELECT txn_date, count(*) AS n, true AS k FROM credit_daily GROUP BY 1),
verdict_credit_cnp AS (SELECT p.txn_date, coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed FROM pending_credit_cnp p LEFT JOIN stats_credit_cnp s USING (txn_date)),
first_fail_credit_cnp AS (SELECT min(txn_date) AS f FROM verdict_credit_cnp WHERE NOT passed),
published_credit_cnp AS (SELECT v.txn_date FROM verdict_credit_cnp v, first_fail_credit_cnp WHERE first_fail_credit_cnp.f IS NULL OR v.txn_date < first_fail_credit_cnp.f)
SELECT 'digital' AS feed,
       CASE WHEN (SELECT count(*) FROM pending_digital) = 0 THEN 'up_to_date'
            WHEN (SELECT f FROM first_fail_digital) IS NOT NULL THEN 'failed' ELSE 'succeeded' END AS outcome,
       coalesce((SELECT list(txn_date ORDER BY txn_date) FROM published_digital), []) AS published_days,
       (SELECT f FROM first_fail_digital) AS rejected_day,
       coalesce((SELECT max(txn_date) FROM published_digital), (SELECT max(last_date) FROM feed_bookmarks WHERE feed = 'digital')) AS last_date
UNION ALL
SELECT 'physical' AS feed,
       CASE WHEN (SELECT count(*) FROM pending_physical) = 0 THEN 'up_to_date'
            WHEN (SELECT f FROM first_fail_physical) IS NOT NULL THEN 'failed' ELSE 'succeeded' END AS outcome,
       coalesce((SELECT list(txn_date ORDER BY txn_date) FROM published_physical), []) AS published_days,
       (SELECT f FROM first_fail_physical) AS rejected_day,
       coalesce((SELECT max(txn_date) FROM published_physical), (SELECT max(last_date) FROM feed_bookmarks WHERE feed = 'physical')) AS last_date
UNION ALL
SELECT 'debit_cnp' AS feed,
       CASE WHEN (SELECT count(*) FROM pending_debit_cnp) = 0 THEN 'up_to_date'
            WHEN (SELECT f FROM first_fail_debit_cnp) IS NOT NULL THEN 'failed' ELSE 'succeeded' END AS outcome,
       coalesce((SELECT list(txn_date ORDER BY txn_date) FROM published_debit_cnp), []) AS published_days,
       (SELECT f FROM first_fail_debit_cnp) AS rejected_day,
       coalesce((SELECT max(txn_date) FROM published_debit_cnp), (SELECT max(last_date) FROM feed_bookmarks WHERE feed = 'debit_cnp')) AS last_date
UNION ALL
SELECT 'credit_cnp' AS feed,
       CASE WHEN (SELECT count(*) FROM pending_credit_cnp) = 0 THEN 'up_to_date'
            WHEN (SELECT f FROM first_fail_credit_cnp) IS NOT NULL THEN 'failed' ELSE 'succeeded' END AS outcome,
       coalesce((SELECT list(txn_date ORDER BY txn_date) FROM published_credit_cnp), []) AS published_days,
       (SELECT f FROM first_fail_credit_cnp) AS rejected_day,
       coalesce((SELECT max(txn_date) FROM published_credit_cnp), (SELECT max(last_date) FROM feed_bookmarks WHERE feed = 'credit_cnp')) AS last_date
