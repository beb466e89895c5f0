-- Successful digital rows loaded on their day versus at any time, per day.
WITH calendar AS (SELECT CAST(d AS DATE) AS txn_date FROM generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d)),
rows AS (SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date, CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS ingestion_date
         FROM digital_txn WHERE response_code = 0),
per_day AS (SELECT txn_date, count(*) FILTER (WHERE ingestion_date = txn_date) AS same_day, count(*) AS all_loaded FROM rows GROUP BY 1)
SELECT c.txn_date, CAST(coalesce(same_day, 0) AS BIGINT) AS same_day, CAST(coalesce(all_loaded, 0) AS BIGINT) AS all_loaded,
       CAST(coalesce(all_loaded, 0) - coalesce(same_day, 0) AS BIGINT) AS late
FROM calendar c LEFT JOIN per_day USING (txn_date)
