-- Rows the digital feed publishes in batches: the same as one catch-up run.
WITH digital_rows AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date
    FROM digital_txn
    WHERE txn_year = ingestion_year AND txn_month = ingestion_month AND txn_day = ingestion_day
), digital_daily AS (
    SELECT txn_date, trim(channel, ' ') AS channel,
           trim(trim(channel, ' ') || CAST(txn_code AS VARCHAR) || device, ' ') AS txn_key,
           CAST(count(*) AS BIGINT) AS txn_count
    FROM digital_rows
    WHERE response_code = 0 AND txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
    GROUP BY 1, 2, 3
),
bm AS (SELECT coalesce(max(last_date), DATE '2023-11-30') AS b FROM feed_bookmarks WHERE feed = 'digital'),
pending AS (SELECT CAST(d AS DATE) AS txn_date FROM bm, generate_series(b + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
            WHERE b + INTERVAL 1 DAY <= DATE '2024-02-29'),
stats AS (SELECT txn_date, count(*) AS n, bool_or(coalesce(channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) OR coalesce(txn_key IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false)) AS k FROM digital_daily GROUP BY 1),
verdict AS (SELECT p.txn_date, coalesce(s.n, 0) > 0 AND coalesce(s.k, false) AS passed FROM pending p LEFT JOIN stats s USING (txn_date)),
first_fail AS (SELECT min(txn_date) AS f FROM verdict WHERE NOT passed),
published AS (SELECT v.txn_date FROM verdict v, first_fail WHERE first_fail.f IS NULL OR v.txn_date < first_fail.f)
SELECT r.* FROM digital_daily r JOIN published USING (txn_date)
