-- Monthly transactions per channel, with their share of the month and their growth.
WITH monthly AS (
    SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, channel_group, channel, CAST(sum(txn_count) AS BIGINT) AS txn_count
    FROM (SELECT 'digital' AS channel_group, * FROM ({{digital_daily}}) UNION ALL SELECT 'physical', * FROM ({{physical_daily}}))
    GROUP BY ALL
)
SELECT m.month, m.channel_group, m.channel, m.txn_count,
       m.txn_count / sum(m.txn_count) OVER (PARTITION BY m.month) AS share,
       p.txn_count AS previous_count, m.txn_count / p.txn_count - 1 AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.month = m.month - INTERVAL 1 MONTH AND p.channel_group = m.channel_group AND p.channel IS NOT DISTINCT FROM m.channel
