-- Each day's fraud rate per channel against the seven days before.
-- uses: gold_channel_fraud_daily
SELECT d.posting_date, d.channel, d.txn_count, d.fraud_count,
       CAST(coalesce(sum(b.txn_count), 0) AS BIGINT) AS base_txn_count,
       CAST(coalesce(sum(b.fraud_count), 0) AS BIGINT) AS base_fraud_count,
       10000 * base_fraud_count / nullif(base_txn_count, 0) AS baseline_bps,
       10000 * d.fraud_count / nullif(d.txn_count, 0) / nullif(baseline_bps, 0) AS lift
FROM gold_channel_fraud_daily d
LEFT JOIN gold_channel_fraud_daily b
    ON b.channel IS NOT DISTINCT FROM d.channel AND d.posting_date - b.posting_date BETWEEN 1 AND 7
WHERE d.posting_date IS NOT NULL
GROUP BY d.posting_date, d.channel, d.txn_count, d.fraud_count
