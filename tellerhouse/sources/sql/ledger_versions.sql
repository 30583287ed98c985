-- Every stored row version of the published table, with its time in UTC and its date in Asia/Kolkata.
SELECT * REPLACE (make_timestamp(epoch_us(txn_ts)) AS txn_ts),
       CAST(make_timestamp(epoch_us(txn_ts)) + INTERVAL 330 MINUTE AS DATE) AS txn_date
FROM ledger_txns
