-- The cells of the fraud mart that the corrections change.
-- uses: dedup_transactions, readable_times, gold_channel_fraud_daily
WITH before AS (
    SELECT CAST(r.instant AS DATE) AS posting_date, upper(trim(t.channel, ' ')) AS channel,
           count(t.txn_id) AS txn_count, TRY_CAST(sum(t.amount) AS DECIMAL(18, 2)) AS txn_amount,
           count(*) FILTER (l.is_fraud = 1) AS fraud_count
    FROM dedup_transactions t
    JOIN accounts a ON a.account_id = t.account_id AND a.customer_id IS NOT NULL
    LEFT JOIN fraud_labels l ON l.txn_id = t.txn_id
    LEFT JOIN readable_times r ON r.written = t.txn_ts
    WHERE t.status = 'SUCCESS' AND coalesce(t.amount, 0) >= 0
    GROUP BY ALL
)
SELECT coalesce(o.posting_date, n.posting_date) AS posting_date, coalesce(o.channel, n.channel) AS channel,
       o.txn_count AS old_txn_count, n.txn_count AS new_txn_count, o.txn_amount AS old_txn_amount,
       n.txn_amount AS new_txn_amount, o.fraud_count AS old_fraud_count, n.fraud_count AS new_fraud_count
FROM before o
FULL JOIN gold_channel_fraud_daily n
    ON o.posting_date IS NOT DISTINCT FROM n.posting_date AND o.channel IS NOT DISTINCT FROM n.channel
WHERE o.txn_count IS DISTINCT FROM n.txn_count OR o.txn_amount IS DISTINCT FROM n.txn_amount
   OR o.fraud_count IS DISTINCT FROM n.fraud_count
