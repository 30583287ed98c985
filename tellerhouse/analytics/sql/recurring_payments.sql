-- Series of equal payments with monthly gaps.
-- uses: live_ledger
SELECT account_id, counterparty_account, txn_type, amount, count(*) AS payment_days, min(txn_date) AS first_date,
       max(txn_date) AS last_date, avg(gap) AS mean_gap_days
FROM (
    SELECT *, txn_date - lag(txn_date)
               OVER (PARTITION BY account_id, counterparty_account, txn_type, amount ORDER BY txn_date) AS gap
    FROM (
        SELECT DISTINCT account_id, counterparty_account, txn_type, amount, txn_date
        FROM live_ledger WHERE status = 'SUCCESS' AND amount > 0
    )
    WHERE COLUMNS(*) IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 3 AND min(gap) >= 26 AND max(gap) <= 35
