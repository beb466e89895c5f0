-- The first test that each raw transaction row fails, or 'counted'.
WITH rows AS (
    SELECT 'digital_txn' AS source_table, printf('%04d-%02d-%02d', txn_year, txn_month, txn_day) AS day, NULL AS amount,
           response_code = 0 AS eligible, NULL AS merchant_code,
           txn_year = ingestion_year AND txn_month = ingestion_month AND txn_day = ingestion_day AS same_period
    FROM digital_txn
    UNION ALL
    SELECT 'branch_txn_a', printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), NULL, txn_type IN (0, 1) AND accept_code = 1, NULL,
           ingestion_year = txn_year AND year = txn_year FROM branch_txn_a
    UNION ALL
    SELECT 'branch_txn_b', printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), NULL, txn_type IN (0, 1) AND accept_code = 1, NULL,
           ingestion_year = txn_year AND year = txn_year FROM branch_txn_b
    UNION ALL
    SELECT 'agent_txn', printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), NULL, status = 1, NULL,
           ingestion_year = txn_year AND year = txn_year FROM agent_txn
    UNION ALL
    SELECT 'debit_txn', regexp_replace(CAST(date_key AS VARCHAR), '^(....)(..)(..)$', '\1-\2-\3'), amount,
           txn_group = 'COMPRA' AND environment = 'No Presente', merchant_code, year = date_key // 10000 AND month = date_key // 100 % 100
    FROM debit_txn
    UNION ALL
    SELECT 'credit_txn', CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN date_key[1:4] || '-' || date_key[5:6] || '-' || date_key[7:8] END, amount,
           txn_group = 'COMPRA' AND environment = 'No presente', merchant_code,
           year = try_cast(date_key[1:4] AS INT) AND month = try_cast(date_key[5:6] AS INT)
    FROM credit_txn
), dated AS (
    SELECT *, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS txn_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id
    FROM rows
), register AS (
    SELECT DISTINCT CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS txn_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id, true AS known
    FROM merchant_snapshot WHERE year = ingestion_year
)
SELECT source_table, txn_date,
       CASE WHEN txn_date IS NULL THEN 'bad_date'
            WHEN NOT coalesce(eligible, false) THEN 'not_eligible'
            WHEN NOT coalesce(same_period, false) THEN 'other_period'
            WHEN source_table IN ('debit_txn', 'credit_txn') AND known IS NULL THEN 'no_merchant'
            ELSE 'counted' END AS fate,
       count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM dated LEFT JOIN register USING (txn_date, merchant_id)
GROUP BY ALL
