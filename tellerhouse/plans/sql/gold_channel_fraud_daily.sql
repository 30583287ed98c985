-- Successful volume and fraud per posting date and channel.
-- uses: silver_transactions
SELECT posting_date, channel, count(txn_id) AS txn_count, TRY_CAST(sum(amount) AS DECIMAL(18, 2)) AS txn_amount,
       count(*) FILTER (is_fraud) AS fraud_count,
       TRY_CAST(sum(CASE WHEN is_fraud THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS fraud_amount,
       round(fraud_count / nullif(txn_count, 0) * 10000, 1) AS fraud_rate_bps
FROM silver_transactions
WHERE status = 'SUCCESS'
GROUP BY posting_date, channel
