-- Daily share of debit purchases made with the card not present.
SELECT txn_date, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE environment = 'No Presente') AS BIGINT) AS cnp_purchases,
       count(*) FILTER (WHERE environment = 'No Presente') / count(*) AS cnp_share
FROM (SELECT *, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS txn_date FROM debit_txn
      WHERE txn_group = 'COMPRA' AND date_key BETWEEN 10000101 AND 99991231)
WHERE txn_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29' AND year = year(txn_date) AND month = month(txn_date)
GROUP BY 1
