-- Days on which a merchant's name differs from its previous snapshot name.
WITH snap AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS snap_date,
           CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END AS merchant_id, merchant_code, merchant_name
    FROM merchant_snapshot
), names AS (
    SELECT snap_date, merchant_id, min(merchant_name) AS merchant_name,
           CAST(count(DISTINCT merchant_code) AS BIGINT) AS code_spellings
    FROM snap WHERE snap_date IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY 1, 2
),
lagged AS (SELECT *, lag(snap_date) OVER w AS prev_date, lag(merchant_name) OVER w AS old_name FROM names WINDOW w AS (PARTITION BY merchant_id ORDER BY snap_date))
SELECT merchant_id AS merchant_number, snap_date AS change_date, old_name, merchant_name AS new_name
FROM lagged WHERE prev_date IS NOT NULL AND old_name IS DISTINCT FROM merchant_name
