-- What each logged run did: outcome, days written, stopping day and query wait.
WITH norm AS (
    SELECT log_path, regexp_replace(replace(content, chr(13) || chr(10), chr(10)), '\n$', '') AS c FROM run_logs
), lines AS (
    SELECT log_path, unnest(string_split(c, chr(10))) AS line, generate_subscripts(string_split(c, chr(10)), 1) AS n FROM norm
), marked AS (
    SELECT *, regexp_matches(line, '^\[\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2}\] \[(INFO|WARNING|ERROR|DEBUG)\]') AS is_event FROM lines
), numbered AS (
    SELECT *, sum(CAST(is_event AS INTEGER)) OVER (PARTITION BY log_path ORDER BY n) AS seq FROM marked
), event_text AS (
    SELECT log_path, seq, string_agg(line, chr(10) ORDER BY n) AS text FROM numbered WHERE seq > 0 GROUP BY 1, 2
), events AS (
    SELECT log_path, regexp_extract(log_path, 'logs/([^/]+)', 1) AS feed, CAST(seq AS INTEGER) AS seq,
           strptime(substr(text, 2, 19), '%Y-%m-%d %H-%M-%S') AS ts,
           regexp_extract(text, '^\[[^]]*\] \[([A-Z]+)\]', 1) AS level,
           regexp_replace(text, '^\[[^]]*\] \[[A-Z]+\] *', '') AS message
    FROM event_text
),
timed AS (SELECT *, lead(ts) OVER (PARTITION BY log_path ORDER BY seq) AS next_ts FROM events),
per_run AS (
    SELECT log_path, feed, min(ts) AS started_at,
           list_sort(list_distinct(list(TRY_CAST(regexp_extract(message, '^writing (\d{4}-\d{2}-\d{2}) to (\S+)', 1) AS DATE))
               FILTER (WHERE regexp_matches(message, '^writing (\d{4}-\d{2}-\d{2}) to (\S+)')))) AS published_days,
           max(TRY_CAST(regexp_extract(message, '^run stopped, error on day: (\d{4}-\d{2}-\d{2})', 1) AS DATE))
               FILTER (WHERE regexp_matches(message, '^run stopped, error on day: (\d{4}-\d{2}-\d{2})')) AS rejected_day,
           sum(date_diff('second', ts, next_ts)) FILTER (WHERE starts_with(message, 'running query for')) AS query_seconds,
           bool_or(starts_with(message, 'error in database connection')) AS connection_error,
           bool_or(contains(message, 'already up to date')) AS up_to_date,
           bool_or(level = 'ERROR' AND NOT contains(message, 'already up to date')) AS error,
           bool_or(starts_with(message, '=== end')) AS ended
    FROM timed GROUP BY 1, 2
)
SELECT log_path, feed, started_at,
       CASE WHEN connection_error THEN 'connection_error' WHEN up_to_date THEN 'up_to_date'
            WHEN error OR rejected_day IS NOT NULL THEN 'failed' WHEN ended THEN 'succeeded' ELSE 'incomplete' END AS outcome,
       coalesce(published_days, []) AS published_days, rejected_day,
       CAST(coalesce(query_seconds, 0) AS BIGINT) AS query_seconds
FROM per_run
