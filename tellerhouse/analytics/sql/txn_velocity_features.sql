-- What each transaction's account had done just before it.
-- uses: live_ledger
SELECT txn_id, account_id, txn_ts, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       CAST(coalesce(sum(amount) OVER last_day, 0) AS DECIMAL(28, 2)) AS amount_24h,
       max(txn_ts) OVER earlier AS previous_ts,
       CASE WHEN device_id IS NOT NULL THEN rank() OVER (PARTITION BY account_id, device_id ORDER BY txn_ts) = 1 END
           AS new_device,
       CASE WHEN city IS NOT NULL THEN rank() OVER (PARTITION BY account_id, city ORDER BY txn_ts) = 1 END AS new_city
FROM live_ledger
WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL
WINDOW timeline AS (PARTITION BY account_id ORDER BY epoch_us(txn_ts)),
       last_hour AS (timeline RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
       last_day AS (timeline RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       earlier AS (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
