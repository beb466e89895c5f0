-- Inventory of raw digital channel values.
SELECT channel AS channel_raw, trim(channel, ' ') AS trimmed,
       coalesce(trim(channel, ' ') IN ('APP', 'SVP', 'SVE', 'SUC', 'CB', 'ALM'), false) AS known, CAST(count(*) AS BIGINT) AS row_count
FROM digital_txn GROUP BY channel
