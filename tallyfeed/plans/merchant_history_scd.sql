-- Merchant name history as validity intervals.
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
days AS (SELECT snap_date, row_number() OVER (ORDER BY snap_date) AS idx FROM (SELECT DISTINCT snap_date FROM snap WHERE snap_date IS NOT NULL)),
marked AS (SELECT n.*, d.idx,
                  CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1 OR lag(n.merchant_name) OVER w IS DISTINCT FROM n.merchant_name THEN 1 ELSE 0 END AS start
           FROM names n JOIN days d USING (snap_date) WINDOW w AS (PARTITION BY n.merchant_id ORDER BY d.idx)),
runs AS (SELECT *, sum(start) OVER (PARTITION BY merchant_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT merchant_id AS merchant_number, any_value(merchant_name) AS merchant_name, min(snap_date) AS valid_from, max(snap_date) AS valid_to,
       max(snap_date) = (SELECT max(snap_date) FROM days) AS is_current
FROM runs GROUP BY merchant_id, run
