-- Credit card-not-present purchases per business day and merchant name,
-- joined to that day's merchant register snapshot on the code read as a
-- 64-bit integer; every matching register row counts.
WITH candidates AS (
    SELECT CAST(try_strptime(date_key, '%Y%m%d') AS DATE) AS txn_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id,
           amount, year, month
    FROM credit_txn
    WHERE txn_group = 'COMPRA' AND environment = 'No presente' AND regexp_full_match(date_key, '[0-9]{8}')
), register AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS snap_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id,
           merchant_name
    FROM merchant_snapshot
    WHERE year = ingestion_year
)
SELECT c.txn_date, r.merchant_name, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(c.amount) AS DECIMAL(28, 2)) AS total_amount
FROM candidates c
JOIN register r ON r.snap_date = c.txn_date AND r.merchant_id = c.merchant_id
WHERE c.txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
  AND c.year = year(c.txn_date) AND c.month = month(c.txn_date)
GROUP BY c.txn_date, r.merchant_name
