-- How far each feed's bookmark lies behind yesterday.
WITH latest AS (SELECT feed, max(last_date) AS last_date FROM feed_bookmarks GROUP BY feed HAVING max(last_date) IS NOT NULL)
SELECT feed, last_date, CAST(date_diff('day', last_date, DATE '2024-02-29') AS INTEGER) AS days_behind,
       CASE WHEN date_diff('day', last_date, DATE '2024-02-29') <= 0 THEN 'up_to_date'
            WHEN date_diff('day', last_date, DATE '2024-02-29') = 1 THEN 'one_day' ELSE 'behind' END AS status
FROM latest
