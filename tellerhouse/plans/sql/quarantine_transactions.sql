-- The rejected transactions.
-- uses: checked_transactions
SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount, bad_reason
FROM checked_transactions
WHERE bad_reason IS NOT NULL
