-- Successful digital transactions first loaded after their business day, by the
-- day of that load. Rows equal in all but the loading day are one transaction.
WITH dated AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day),
           CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date,
           CAST(try_strptime(printf('%04d-%02d-%02d', ingestion_year, ingestion_month, ingestion_day), '%Y-%m-%d') AS DATE) AS load_date
    FROM digital_txn
    WHERE response_code = 0
), first_loads AS (
    SELECT * EXCLUDE (load_date), min(load_date) AS load_date
    FROM dated
    WHERE txn_date IS NOT NULL AND load_date IS NOT NULL
    GROUP BY ALL
)
SELECT load_date, txn_date, trim(channel, ' ') AS channel,
       trim(trim(channel, ' ') || CAST(txn_code AS VARCHAR) || device, ' ') AS txn_key,
       CAST(count(*) AS BIGINT) AS txn_count
FROM first_loads
WHERE load_date > txn_date
GROUP BY 1, 2, 3, 4
