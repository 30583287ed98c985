-- Delivered rows and their amount per outcome of validation, posting date and channel.
-- uses: readable_times
SELECT CASE WHEN t.amount < 0 THEN 'NEGATIVE_AMOUNT' WHEN a.customer_id IS NULL THEN 'ORPHAN_ACCOUNT' ELSE 'CLEAN' END
           AS outcome,
       CAST(r.instant AS DATE) AS posting_date, upper(trim(t.channel, ' ')) AS channel, count(*) AS row_count,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28, 2)) AS amount
FROM raw_txns t
LEFT JOIN accounts a USING (account_id)
LEFT JOIN readable_times r ON r.written = t.txn_ts
GROUP BY ALL
