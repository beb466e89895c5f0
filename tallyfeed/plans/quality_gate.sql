-- Verdict for every calendar day of the digital feed.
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
), calendar AS (SELECT CAST(d AS DATE) AS txn_date FROM generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d)),
stats AS (SELECT txn_date, count(*) AS row_count, bool_or(coalesce(channel IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) OR coalesce(txn_key IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false)) AS known
          FROM digital_daily GROUP BY 1)
SELECT c.txn_date, CAST(coalesce(s.row_count, 0) AS BIGINT) AS row_count, coalesce(s.known, false) AS has_known_channel,
       coalesce(s.row_count, 0) > 0 AND coalesce(s.known, false) AS passed,
       CASE WHEN coalesce(s.row_count, 0) = 0 THEN 'empty' WHEN NOT coalesce(s.known, false) THEN 'no_known_channel' END AS reason
FROM calendar c LEFT JOIN stats s USING (txn_date)
