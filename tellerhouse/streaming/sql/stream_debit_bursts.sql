-- Runs of at least three debits of one account, each within ten minutes of the one before.
-- uses: live_ledger
WITH debits AS (
    SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY account_id ORDER BY txn_ts) + INTERVAL 10 MINUTE AS breaks
    FROM live_ledger
    WHERE txn_type = 'DEBIT' AND account_id IS NOT NULL AND txn_ts IS NOT NULL
)
SELECT account_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS debit_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS debit_amount
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY account_id ORDER BY txn_ts) AS burst FROM debits)
GROUP BY account_id, burst
HAVING count(*) >= 3
