-- Transactions with the fraud reports that dispute them within thirty days.
-- uses: live_ledger
SELECT txn_id, account_id, txn_ts, amount, channel, fraud_type, reported_on AS reported_date,
       CAST(reported_on - txn_date AS INTEGER) AS delay_days
FROM live_ledger
JOIN (
    SELECT txn_id, fraud_type, TRY_CAST(regexp_extract(reported_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS reported_on
    FROM fraud_labels WHERE is_fraud = 1
) USING (txn_id)
WHERE delay_days BETWEEN 0 AND 30
