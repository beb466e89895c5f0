-- Merchants of the latest snapshot with their name and code spellings.
WITH snap AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS snap_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id, merchant_code, merchant_name
    FROM merchant_snapshot
), names AS (
    SELECT snap_date, merchant_id, min(merchant_name) AS merchant_name,
           CAST(count(DISTINCT merchant_code) AS BIGINT) AS code_spellings
    FROM snap WHERE snap_date IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT merchant_id AS merchant_number, merchant_name, code_spellings FROM names
WHERE snap_date = (SELECT max(snap_date) FROM snap WHERE snap_date IS NOT NULL)
