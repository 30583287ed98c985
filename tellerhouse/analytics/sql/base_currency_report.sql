-- Successful spend and fraud losses in rupees, each transaction at the latest rate up to its local day.
-- uses: live_ledger
WITH valued AS (
    SELECT *, round(CAST(amount AS DECIMAL(20, 2)) * CASE WHEN currency = 'INR' THEN 1 ELSE (
        SELECT inr_per_unit FROM fx_rates r
        WHERE r.currency = t.currency AND r.rate_date <= t.txn_date AND inr_per_unit > 0
        ORDER BY rate_date DESC, published_at DESC NULLS LAST, inr_per_unit DESC LIMIT 1
    ) END, 2) AS inr
    FROM live_ledger t
    WHERE status = 'SUCCESS'
)
SELECT txn_date, channel, currency, count(*) AS txn_count, count(*) - count(inr) AS unvalued_count,
       CAST(coalesce(sum(inr), 0) AS DECIMAL(38, 2)) AS spend_inr,
       CAST(coalesce(sum(inr) FILTER (txn_id IN (SELECT txn_id FROM fraud_labels WHERE is_fraud = 1)), 0)
            AS DECIMAL(38, 2)) AS fraud_loss_inr
FROM valued
GROUP BY txn_date, channel, currency
