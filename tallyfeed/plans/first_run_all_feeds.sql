-- Outcome, days published and bookmark of each feed in the first three runs,
-- on 2024-01-08 twice and on 2024-03-01, from 2023-12-01 on. Every run stops
-- before the first day that fails its check.
WITH failed AS (
    SELECT feed, min(CASE WHEN NOT passed THEN txn_date END) AS day FROM ({{feed_day_verdicts}}) GROUP BY feed
), runs AS (
    SELECT * FROM (VALUES (1, DATE '2024-01-08'), (2, DATE '2024-01-08'), (3, DATE '2024-03-01')) r(run_no, run_date)
), reached AS (
    SELECT run_no, run_date, feed, day, least(run_date, coalesce(day, run_date)) - 1 AS last_date
    FROM runs, failed
), steps AS (
    SELECT *, coalesce(lag(last_date) OVER (PARTITION BY feed ORDER BY run_no), DATE '2023-11-30') AS before FROM reached
)
SELECT run_no, run_date, feed,
       CASE WHEN before = run_date - 1 THEN 'up_to_date' WHEN day < run_date THEN 'failed' ELSE 'succeeded' END AS outcome,
       CAST(last_date - before AS BIGINT) AS days_published,
       CASE WHEN last_date > DATE '2023-11-30' THEN last_date END AS last_date
FROM steps
