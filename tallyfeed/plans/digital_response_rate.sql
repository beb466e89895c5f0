-- Success rate per day and trimmed channel over the rows the digital feed considers.
WITH digital_rows AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) AS txn_date
    FROM digital_txn
    WHERE txn_year = ingestion_year AND txn_month = ingestion_month AND txn_day = ingestion_day
)
SELECT txn_date, trim(channel, ' ') AS channel, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE response_code = 0) AS BIGINT) AS succeeded,
       count(*) FILTER (WHERE response_code = 0) / count(*) AS success_rate
FROM digital_rows WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
GROUP BY 1, 2
