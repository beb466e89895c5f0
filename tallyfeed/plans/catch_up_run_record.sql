-- What a full run on 2024-03-01 finds in each pending day of each feed.
WITH verdicts AS (
    {{feed_day_verdicts}}
), nulls AS (
    SELECT 'digital' AS feed, txn_date, sum((channel IS NULL)::INT + (txn_key IS NULL)::INT) AS n FROM ({{digital_daily}}) GROUP BY ALL
    UNION ALL
    SELECT 'physical' AS feed, txn_date, sum((channel IS NULL)::INT + (txn_key IS NULL)::INT) AS n FROM ({{physical_daily}}) GROUP BY ALL
    UNION ALL
    SELECT 'debit_cnp' AS feed, txn_date, sum((merchant_name IS NULL)::INT + (total_amount IS NULL)::INT) AS n FROM ({{debit_cnp_daily}}) GROUP BY ALL
    UNION ALL
    SELECT 'credit_cnp' AS feed, txn_date, sum((merchant_name IS NULL)::INT + (total_amount IS NULL)::INT) AS n FROM ({{credit_cnp_daily}}) GROUP BY ALL
), bookmarks AS (
    SELECT feed, max(last_date) AS last_date FROM feed_bookmarks GROUP BY feed
), pending AS (
    SELECT v.*, min(CASE WHEN NOT passed THEN txn_date END) OVER (PARTITION BY feed) AS failed_day
    FROM verdicts v LEFT JOIN bookmarks b USING (feed)
    WHERE b.last_date IS NULL OR txn_date > b.last_date
)
SELECT feed, txn_date,
       CASE WHEN txn_date > failed_day THEN 'not_reached' WHEN txn_date = failed_day THEN 'rejected' ELSE 'published' END AS status,
       CASE WHEN txn_date > failed_day THEN NULL ELSE row_count END AS row_count,
       CASE WHEN txn_date > failed_day THEN NULL ELSE CAST(coalesce(n, 0) AS BIGINT) END AS null_cells,
       CASE WHEN txn_date = failed_day THEN reason END AS reason
FROM pending LEFT JOIN nulls USING (feed, txn_date)
