-- Successful debits by segment and age band, with one column per channel.
-- uses: silver_transactions, silver_customers
SELECT segment, age_band, customer_count, CAST(coalesce(COLUMNS('_amount$'), 0) AS DECIMAL(28, 2))
FROM (
    SELECT segment, age_band, count(DISTINCT customer_id) AS customer_count,
           sum(amount) FILTER (channel = 'UPI') AS upi_amount, sum(amount) FILTER (channel = 'POS') AS pos_amount,
           sum(amount) FILTER (channel = 'ECOM') AS ecom_amount, sum(amount) FILTER (channel = 'ATM') AS atm_amount,
           sum(amount) FILTER (channel = 'IMPS') AS imps_amount, sum(amount) FILTER (channel = 'NEFT') AS neft_amount,
           sum(amount) FILTER (channel = 'RTGS') AS rtgs_amount,
           sum(amount) FILTER (coalesce(channel, '') NOT IN ('UPI', 'POS', 'ECOM', 'ATM', 'IMPS', 'NEFT', 'RTGS'))
               AS other_amount
    FROM silver_transactions
    JOIN (SELECT DISTINCT customer_id, segment, age_band FROM silver_customers) USING (customer_id)
    WHERE status = 'SUCCESS' AND txn_type = 'DEBIT'
    GROUP BY ALL
)
