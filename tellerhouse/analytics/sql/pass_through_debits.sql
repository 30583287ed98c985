-- Debits that take out nearly all of the latest credit within an hour.
-- uses: live_ledger
WITH moved AS (
    SELECT * FROM live_ledger WHERE status = 'SUCCESS' AND amount > 0 AND account_id IS NOT NULL AND txn_ts IS NOT NULL
), credits AS (
    SELECT * FROM moved WHERE txn_type = 'CREDIT'
    QUALIFY row_number() OVER (PARTITION BY account_id, txn_ts ORDER BY amount DESC, txn_id NULLS FIRST) = 1
)
SELECT d.account_id, d.txn_id AS debit_txn_id, d.txn_ts AS debit_ts, d.amount AS debit_amount,
       c.txn_id AS credit_txn_id, c.txn_ts AS credit_ts, c.amount AS credit_amount
FROM moved d
ASOF JOIN credits c ON c.account_id = d.account_id AND d.txn_ts > c.txn_ts
WHERE d.txn_type = 'DEBIT' AND d.txn_ts <= c.txn_ts + INTERVAL 1 HOUR
  AND d.amount BETWEEN CAST(c.amount AS DECIMAL(28, 2)) * 0.9 AND c.amount
