-- Debit and credit counts and values side by side per day and name.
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
)
SELECT coalesce(d.txn_date, c.txn_date) AS txn_date, CASE WHEN d.txn_date IS NOT NULL THEN d.merchant_name ELSE c.merchant_name END AS merchant_name,
       d.txn_count AS debit_count, d.total_amount AS debit_amount, c.txn_count AS credit_count, c.total_amount AS credit_amount
FROM debit_daily d FULL OUTER JOIN credit_daily c ON d.txn_date = c.txn_date AND d.merchant_name IS NOT DISTINCT FROM c.merchant_name
