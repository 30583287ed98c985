-- Active accounts without a successful transaction in the sixty days to the end of 2025.
-- uses: live_ledger
SELECT account_id, last_txn_date, CAST(DATE '2025-12-31' - last_txn_date AS INTEGER) AS idle_days,
       max(balance) AS balance
FROM accounts
LEFT JOIN (
    SELECT account_id, max(txn_date) AS last_txn_date
    FROM live_ledger WHERE status = 'SUCCESS' AND txn_date <= DATE '2025-12-31' GROUP BY ALL
) USING (account_id)
WHERE account_id IS NOT NULL AND status = 'ACTIVE'
  AND coalesce(TRY_CAST(regexp_extract(open_date, '^\d{4}-\d\d-\d\d$') AS DATE) < DATE '2025-11-02', true)
  AND coalesce(last_txn_date < DATE '2025-11-02', true)
GROUP BY account_id, last_txn_date
