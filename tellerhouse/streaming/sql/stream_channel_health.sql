-- Attempts and failures per channel and hour-long window, starting every quarter of an hour.
-- uses: live_ledger
SELECT time_bucket(INTERVAL 15 MINUTE, txn_ts) - to_minutes(minutes_back) AS window_start, channel,
       count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures, failures / attempts AS failure_rate,
       CAST(coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0) AS DECIMAL(28, 2)) AS success_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM live_ledger WHERE txn_ts IS NOT NULL)
GROUP BY window_start, channel
