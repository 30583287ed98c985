-- The control figures of the whole load.
-- uses: dated_raw_txns, gold_customer_profile, gold_loan_portfolio, gold_channel_fraud_daily
SELECT metric, label, CAST(figure AS BIGINT) AS figure
FROM (
    SELECT 'ingest_date', CAST(ingest_date AS VARCHAR), count(*) FROM dated_raw_txns GROUP BY ALL
    UNION ALL SELECT 'age_band', age_band, count(*) FROM silver_customers GROUP BY ALL
    UNION ALL SELECT 'asset_class', asset_class, count(*) FROM silver_loans GROUP BY ALL
    UNION ALL SELECT 'relationship_tier', relationship_tier, count(*) FROM gold_customer_profile GROUP BY ALL
    UNION ALL SELECT 'preferred_channel', preferred_channel, count(*) FROM gold_customer_profile GROUP BY ALL
    UNION ALL SELECT 'profile_rows', NULL, count(*) FROM gold_customer_profile
    UNION ALL SELECT 'portfolio_rows', NULL, count(*) FROM gold_loan_portfolio
    UNION ALL SELECT 'fraud_daily_rows', NULL, count(*) FROM gold_channel_fraud_daily
    UNION ALL SELECT 'attention_rows', NULL, count(*) FROM gold_customer_profile WHERE attention_flag
    UNION ALL SELECT 'fraud_total', NULL, sum(fraud_count) FROM gold_channel_fraud_daily
    UNION ALL SELECT 'upi_txn_count', NULL, sum(txn_count) FROM gold_channel_fraud_daily WHERE channel = 'UPI'
    UNION ALL SELECT 'upi_fraud_count', NULL, sum(fraud_count) FROM gold_channel_fraud_daily WHERE channel = 'UPI'
) AS figures (metric, label, figure)
