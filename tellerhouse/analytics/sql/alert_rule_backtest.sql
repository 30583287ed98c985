-- Each transaction alert against the confirmed fraud among the live rows.
-- uses: double_charges, impossible_travel, pass_through_debits
WITH frauds AS (
    SELECT DISTINCT txn_id FROM live_ledger WHERE txn_id IN (SELECT txn_id FROM fraud_labels WHERE is_fraud = 1)
), raised (rule, txn_id) AS (
    SELECT unnest(['double_charge', 'impossible_travel', 'pass_through']), NULL
    UNION SELECT 'double_charge', txn_id FROM double_charges
    UNION SELECT 'impossible_travel', txn_id FROM impossible_travel
    UNION SELECT 'pass_through', debit_txn_id FROM pass_through_debits
)
SELECT rule, count(txn_id) AS alerts, count(*) FILTER (is_fraud) AS confirmed,
       confirmed / nullif(alerts, 0) AS precision, confirmed / (SELECT nullif(count(*), 0) FROM frauds) AS recall
FROM (SELECT *, txn_id IN (SELECT txn_id FROM frauds) AS is_fraud FROM raised)
GROUP BY rule
