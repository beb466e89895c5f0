-- Rows the credit_cnp catch-up publishes from its stored bookmark with run date 2024-03-01.
WITH debit_candidates AS (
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
bm AS (SELECT coalesce(max(last_date), DATE '2023-11-30') AS b FROM feed_bookmarks WHERE feed = 'credit_cnp'),
pending AS (SELECT CAST(d AS DATE) AS txn_date FROM bm, generate_series(b + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
            WHERE b + INTERVAL 1 DAY <= DATE '2024-02-29'),
stats AS (SELECT txn_date, count(*) AS n, true AS k FROM credit_daily GROUP BY 1),
verdict AS (SELECT p.txn_date, coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed FROM pending p LEFT JOIN stats s USING (txn_date)),
first_fail AS (SELECT min(txn_date) AS f FROM verdict WHERE NOT passed),
published AS (SELECT v.txn_date FROM verdict v, first_fail WHERE first_fail.f IS NULL OR v.txn_date < first_fail.f)
SELECT r.* FROM credit_daily r JOIN published USING (txn_date)
