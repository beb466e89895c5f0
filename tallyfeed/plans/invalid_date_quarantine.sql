-- Digital rows with a missing or impossible business date, with the reason.
SELECT *, CASE WHEN txn_year IS NULL OR txn_month IS NULL OR txn_day IS NULL THEN 'missing' ELSE 'impossible' END AS reason
FROM digital_txn WHERE CAST(try_strptime(printf('%04d-%02d-%02d', txn_year, txn_month, txn_day), '%Y-%m-%d') AS DATE) IS NULL
