-- The event archive after every log file is added once.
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
)
SELECT * FROM events
