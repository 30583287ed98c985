-- Days on which three or more payments below 50,000 reached that sum within 24 hours.
-- uses: live_ledger
SELECT account_id, txn_date, min(txn_ts) AS first_alert_ts, max(pieces) AS peak_pieces,
       CAST(max(moved) AS DECIMAL(28, 2)) AS peak_amount
FROM (
    SELECT *, count(*) OVER last_day AS pieces, sum(amount) OVER last_day AS moved
    FROM (
        SELECT DISTINCT txn_id, account_id, txn_ts, txn_date, amount
        FROM live_ledger
        WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND amount > 0 AND amount < 50000
          AND account_id IS NOT NULL AND txn_ts IS NOT NULL
    )
    WINDOW last_day AS (PARTITION BY account_id ORDER BY epoch_us(txn_ts) RANGE 86400000000 PRECEDING)
)
WHERE pieces >= 3 AND moved >= 50000
GROUP BY ALL
