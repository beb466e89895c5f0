-- Debit card-not-present purchases per day, named by the register name history.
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
), snap AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS snap_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id, merchant_code, merchant_name
    FROM merchant_snapshot
), names AS (
    SELECT snap_date, merchant_id, min(merchant_name) AS merchant_name,
           CAST(count(DISTINCT merchant_code) AS BIGINT) AS code_spellings
    FROM snap WHERE snap_date IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY 1, 2
),
days AS (SELECT snap_date, row_number() OVER (ORDER BY snap_date) AS idx FROM (SELECT DISTINCT snap_date FROM snap WHERE snap_date IS NOT NULL)),
marked AS (SELECT n.*, d.idx,
                  CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1 OR lag(n.merchant_name) OVER w IS DISTINCT FROM n.merchant_name THEN 1 ELSE 0 END AS start
           FROM names n JOIN days d USING (snap_date) WINDOW w AS (PARTITION BY n.merchant_id ORDER BY d.idx)),
runs AS (SELECT *, sum(start) OVER (PARTITION BY merchant_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM marked),
history AS (SELECT merchant_id, any_value(merchant_name) AS merchant_name, min(snap_date) AS valid_from, max(snap_date) AS valid_to
            FROM runs GROUP BY merchant_id, run)
SELECT c.txn_date, h.merchant_name, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(c.amount) AS DECIMAL(28, 2)) AS total_amount
FROM debit_candidates c
JOIN (SELECT p.txn_date, max(d.snap_date) AS snap_date
      FROM (SELECT DISTINCT txn_date FROM debit_candidates) p JOIN days d ON d.snap_date <= p.txn_date GROUP BY 1) l USING (txn_date)
JOIN history h ON h.merchant_id = c.merchant_id AND l.snap_date BETWEEN h.valid_from AND h.valid_to
GROUP BY 1, 2
