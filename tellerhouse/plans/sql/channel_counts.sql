-- Successful transactions, and fraud of any status, per customer and channel.
-- uses: silver_transactions
SELECT customer_id, channel, bool_or(status = 'SUCCESS') AS used, count(txn_id) FILTER (status = 'SUCCESS') AS txns,
       CAST(sum(amount) FILTER (status = 'SUCCESS' AND txn_type = 'DEBIT') AS DECIMAL(28, 2)) AS debits,
       CAST(sum(amount) FILTER (status = 'SUCCESS' AND txn_type = 'CREDIT') AS DECIMAL(28, 2)) AS credits,
       count(txn_id) FILTER (is_fraud) AS frauds
FROM silver_transactions
GROUP BY ALL
