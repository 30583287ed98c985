-- The accepted transactions with their labels and their city.
-- uses: checked_transactions
SELECT t.* EXCLUDE (record_source, city, bad_reason), coalesce(l.is_fraud = 1, false) AS is_fraud, l.fraud_type,
       t.record_source, t.city
FROM checked_transactions t
LEFT JOIN fraud_labels l ON l.txn_id = t.txn_id
WHERE t.bad_reason IS NULL
