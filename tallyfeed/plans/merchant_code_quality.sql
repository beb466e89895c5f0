-- Card rows by the state of their merchant code.
WITH known AS (SELECT DISTINCT CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id FROM merchant_snapshot),
rows AS (SELECT 'debit_txn' AS table_name, merchant_code FROM debit_txn UNION ALL SELECT 'credit_txn', merchant_code FROM credit_txn)
SELECT table_name, CASE WHEN merchant_code IS NULL THEN 'null'
                        WHEN CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END IS NULL THEN 'not_integer'
                        WHEN CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END IN (SELECT merchant_id FROM known WHERE merchant_id IS NOT NULL) THEN 'known'
                        ELSE 'unknown' END AS code_class,
       CAST(count(*) AS BIGINT) AS row_count
FROM rows GROUP BY 1, 2
