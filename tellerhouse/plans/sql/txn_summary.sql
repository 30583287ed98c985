-- Transaction totals, preferred channel and fraud count per customer.
-- uses: channel_counts
SELECT customer_id, CAST(sum(txns) AS BIGINT) AS txn_count, TRY_CAST(sum(debits) AS DECIMAL(18, 2)) AS debit_amount,
       TRY_CAST(sum(credits) AS DECIMAL(18, 2)) AS credit_amount,
       (list(channel ORDER BY txns DESC, channel NULLS FIRST) FILTER (used))[1] AS preferred_channel,
       CAST(sum(frauds) AS BIGINT) AS fraud_txn_count
FROM channel_counts
GROUP BY customer_id
