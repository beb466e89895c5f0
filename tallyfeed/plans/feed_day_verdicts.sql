-- The day check of each feed for every calendar day of the range.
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
), calendar AS (SELECT CAST(d AS DATE) AS txn_date FROM generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d))
SELECT 'digital' AS feed, c.txn_date, CAST(coalesce(s.n, 0) AS BIGINT) AS row_count,
       coalesce(s.k, false) AS has_known_channel,
       coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'empty' WHEN NOT coalesce(s.k, false) THEN 'no_known_channel' END AS reason
FROM calendar c LEFT JOIN (SELECT txn_date, count(*) AS n, bool_or(coalesce(channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) OR coalesce(txn_key IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false)) AS k FROM digital_daily GROUP BY 1) s USING (txn_date)
UNION ALL
SELECT 'physical' AS feed, c.txn_date, CAST(coalesce(s.n, 0) AS BIGINT) AS row_count,
       coalesce(s.k, false) AS has_known_channel,
       coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'empty' WHEN NOT coalesce(s.k, false) THEN 'no_known_channel' END AS reason
FROM calendar c LEFT JOIN (SELECT txn_date, count(*) AS n, bool_or(coalesce(channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) OR coalesce(txn_key IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false)) AS k FROM physical_daily GROUP BY 1) s USING (txn_date)
UNION ALL
SELECT 'debit_cnp' AS feed, c.txn_date, CAST(coalesce(s.n, 0) AS BIGINT) AS row_count,
       CAST(NULL AS BOOLEAN) AS has_known_channel,
       coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'empty' WHEN NOT coalesce(s.k, false) THEN 'no_known_channel' END AS reason
FROM calendar c LEFT JOIN (SELECT txn_date, count(*) AS n, count(*) > 0 AS k FROM debit_daily GROUP BY 1) s USING (txn_date)
UNION ALL
SELECT 'credit_cnp' AS feed, c.txn_date, CAST(coalesce(s.n, 0) AS BIGINT) AS row_count,
       CAST(NULL AS BOOLEAN) AS has_known_channel,
       coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'empty' WHEN NOT coalesce(s.k, false) THEN 'no_known_channel' END AS reason
FROM calendar c LEFT JOIN (SELECT txn_date, count(*) AS n, count(*) > 0 AS k FROM credit_daily GROUP BY 1) s USING (txn_date)
