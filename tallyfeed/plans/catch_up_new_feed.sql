-- Declined digital transactions per day, channel and response code: the days
-- before the first one without rows or without a known channel code.
WITH declined AS (
    SELECT CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
           trim(channel, ' ') AS channel, response_code, CAST(count(*) AS BIGINT) AS txn_count
    FROM digital_txn
    WHERE txn_year = ingestion_year AND txn_month = ingestion_month AND txn_day = ingestion_day AND response_code <> 0
    GROUP BY 1, 2, 3
), started AS (
    SELECT coalesce(max(last_date) + 1, DATE '2023-12-01') AS first FROM feed_bookmarks WHERE feed = 'digital_declined'
), days AS (
    SELECT CAST(d AS DATE) AS txn_date FROM started, generate_series(first, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
), stopped AS (
    SELECT min(txn_date) AS day FROM days
    WHERE txn_date NOT IN (SELECT txn_date FROM declined WHERE txn_date IS NOT NULL AND channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'))
)
SELECT declined.* FROM declined JOIN days USING (txn_date), stopped
WHERE stopped.day IS NULL OR txn_date < stopped.day
