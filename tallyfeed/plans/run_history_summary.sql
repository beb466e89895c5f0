-- Runs and outcomes per feed.
SELECT feed, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE outcome = 'succeeded') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'up_to_date') AS BIGINT) AS up_to_date,
       CAST(count(*) FILTER (WHERE outcome IS NULL) AS BIGINT) AS unrecorded,
       max(run_date) AS last_run_date, max(run_date) FILTER (WHERE outcome = 'succeeded') AS last_success_date
FROM feed_run_history GROUP BY feed
