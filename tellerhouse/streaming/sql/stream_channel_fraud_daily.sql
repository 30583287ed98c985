-- The fraud mart that is kept current equals the one that is rebuilt.
-- uses: gold_channel_fraud_daily
SELECT * FROM gold_channel_fraud_daily
