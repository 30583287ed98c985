-- Every corrected transaction with its verdict.
-- uses: checked_transactions
SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount, bad_reason, channel,
       merchant_category, record_source
FROM checked_transactions
