-- All fraud in the daily mart, and the totals of the UPI channel.
-- uses: mart_audit
SELECT * FROM mart_audit WHERE metric IN ('fraud_total', 'upi_txn_count', 'upi_fraud_count')
