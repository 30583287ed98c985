-- Confirmed fraud losses and reporting delays per type and channel.
-- uses: live_ledger
SELECT fraud_type, channel, count(*) AS txn_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS loss_amount,
       count(DISTINCT account_id) AS victim_accounts,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_days,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay_days
FROM (
    SELECT *, CAST(reported_on - txn_date AS INTEGER) AS delay
    FROM live_ledger
    JOIN (
        SELECT txn_id, min(fraud_type) AS fraud_type,
               min(TRY_CAST(regexp_extract(reported_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS reported_on
        FROM fraud_labels WHERE is_fraud = 1 GROUP BY ALL
    ) USING (txn_id)
    WHERE status = 'SUCCESS'
)
GROUP BY fraud_type, channel
