-- Days after each feed's bookmark up to the day before 2024-03-01.
WITH latest AS (SELECT feed, max(last_date) AS l FROM feed_bookmarks GROUP BY feed HAVING max(last_date) IS NOT NULL)
SELECT feed, CAST(d AS DATE) AS txn_date FROM latest, generate_series(l + INTERVAL 1 DAY, DATE '2024-02-29', INTERVAL 1 DAY) g(d)
WHERE l + INTERVAL 1 DAY <= DATE '2024-02-29'
