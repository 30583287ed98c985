-- Payments from one account of the bank to another.
-- uses: live_ledger
SELECT txn_id, account_id AS payer, counterparty_account AS payee, txn_ts, amount,
       EXISTS (SELECT 1 FROM fraud_labels l WHERE l.txn_id = t.txn_id AND l.is_fraud = 1) AS is_fraud
FROM live_ledger t
WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND amount > 0 AND account_id <> counterparty_account
  AND account_id IN (SELECT account_id FROM accounts) AND counterparty_account IN (SELECT account_id FROM accounts)
