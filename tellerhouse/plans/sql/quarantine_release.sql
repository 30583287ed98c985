-- The silver rows of the accounts opened from 2026 on, which come late, and the quarantine over all accounts.
-- uses: silver_transactions, quarantine_transactions
SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount, 'RELEASED' AS outcome
FROM silver_transactions
WHERE account_id IN (
    SELECT account_id FROM accounts
    WHERE regexp_full_match(open_date, '\d{4}-\d\d-\d\d') AND try_cast(open_date AS DATE) >= DATE '2026-01-01'
)
UNION ALL
SELECT * FROM quarantine_transactions
