-- Greatest recorded bookmark per feed.
SELECT feed, max(last_date) AS last_date FROM feed_bookmarks GROUP BY feed
