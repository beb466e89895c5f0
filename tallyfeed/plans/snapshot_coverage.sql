-- Register rows and merchants per calendar day.
WITH calendar AS (SELECT CAST(d AS DATE) AS txn_date FROM generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d)),
per_day AS (SELECT CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS txn_date, count(*) AS snapshot_rows,
                   count(DISTINCT CASE WHEN regexp_full_match(merchant_code, '-?[0-9]+') THEN try_cast(merchant_code AS BIGINT) END) AS distinct_merchants
            FROM merchant_snapshot WHERE year = ingestion_year GROUP BY 1)
SELECT c.txn_date AS snapshot_date, CAST(coalesce(snapshot_rows, 0) AS BIGINT) AS snapshot_rows, CAST(coalesce(distinct_merchants, 0) AS BIGINT) AS distinct_merchants
FROM calendar c LEFT JOIN per_day USING (txn_date)
