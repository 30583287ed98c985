-- Card-present debits within an hour of one in another city.
-- uses: live_ledger
SELECT *, lag(txn_ts) OVER uses AS previous_txn_ts, lag(txn_id) OVER uses AS previous_txn_id,
       lag(city) OVER uses AS previous_city
FROM (
    SELECT DISTINCT account_id, txn_ts, txn_id, nullif(upper(trim(city, ' ')), '') AS city
    FROM live_ledger WHERE txn_type = 'DEBIT' AND channel IN ('POS', 'ATM')
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW uses AS (PARTITION BY account_id ORDER BY txn_ts, txn_id, city)
QUALIFY city <> previous_city AND txn_ts <= previous_txn_ts + INTERVAL 1 HOUR
