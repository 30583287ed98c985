-- The keys that point from one feed to nothing in another.
WITH used (feed, column_name, missing_key) AS (
    SELECT 'raw_txns', 'account_id', account_id FROM raw_txns
    UNION ALL SELECT 'txn_updates', 'account_id', account_id FROM txn_updates
    UNION ALL SELECT 'cards', 'account_id', account_id FROM cards
    UNION ALL SELECT 'accounts', 'customer_id', customer_id FROM accounts
    UNION ALL SELECT 'loans', 'customer_id', customer_id FROM loans
    UNION ALL SELECT 'cards', 'customer_id', customer_id FROM cards
    UNION ALL SELECT 'accounts', 'branch_code', branch_code FROM accounts
    UNION ALL SELECT 'fraud_labels', 'txn_id', txn_id FROM fraud_labels
), known (column_name, missing_key) AS (
    SELECT 'account_id', account_id FROM accounts
    UNION ALL SELECT 'customer_id', customer_id FROM bank_customers
    UNION ALL SELECT 'branch_code', branch_code FROM branches
    UNION ALL SELECT 'txn_id', txn_id FROM raw_txns
    UNION ALL SELECT 'txn_id', txn_id FROM txn_updates
    UNION ALL SELECT 'txn_id', txn_id FROM ledger_txns
)
SELECT feed, column_name, missing_key, count(*) AS row_count
FROM used ANTI JOIN known USING (column_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
