-- Payments that follow an equal one within a minute, under another id.
-- uses: live_ledger
SELECT *, lag(txn_id) OVER same_charge AS previous_txn_id, lag(txn_ts) OVER same_charge AS previous_ts
FROM (
    SELECT DISTINCT txn_id, account_id, counterparty_account, amount, txn_ts
    FROM live_ledger WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND amount > 0
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW same_charge AS (PARTITION BY account_id, counterparty_account, amount ORDER BY txn_ts, txn_id)
QUALIFY previous_txn_id <> txn_id AND txn_ts <= previous_ts + INTERVAL 60 SECOND
