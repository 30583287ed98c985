-- Successful spend per local day and channel.
-- uses: live_ledger
SELECT txn_date, channel, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(29, 2)) AS total_amount
FROM live_ledger
WHERE status = 'SUCCESS'
GROUP BY ALL
