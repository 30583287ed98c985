-- Internal transfers whose legs do not pair up within a day.
-- uses: live_ledger
SELECT txn_date, if(txn_type = 'DEBIT', account_id, counterparty_account) AS payer,
       if(txn_type = 'DEBIT', counterparty_account, account_id) AS payee, amount,
       count(*) FILTER (txn_type = 'DEBIT') AS debit_legs, count(*) FILTER (txn_type = 'CREDIT') AS credit_legs
FROM live_ledger
WHERE status = 'SUCCESS' AND txn_ts IS NOT NULL AND amount IS NOT NULL
  AND account_id IN (SELECT account_id FROM accounts) AND counterparty_account IN (SELECT account_id FROM accounts)
GROUP BY ALL
HAVING debit_legs <> credit_legs
