-- Each listed branch's accounts, deposits, volume and fraud.
-- uses: silver_transactions
SELECT b.*, coalesce(a.accounts, 0) AS account_count, coalesce(a.customers, 0) AS customer_count,
       CAST(coalesce(a.deposits, 0) AS DECIMAL(28, 2)) AS deposits, coalesce(t.txns, 0) AS txn_count,
       CAST(coalesce(t.amount, 0) AS DECIMAL(28, 2)) AS txn_amount, coalesce(t.frauds, 0) AS fraud_count
FROM (
    SELECT branch_code, min(branch_name) AS branch_name, min(region) AS region
    FROM branches WHERE branch_code IS NOT NULL GROUP BY ALL
) b
LEFT JOIN (
    SELECT branch_code, count(DISTINCT account_id) AS accounts, count(DISTINCT customer_id) AS customers,
           sum(balance) FILTER (status <> 'CLOSED') AS deposits
    FROM accounts GROUP BY ALL
) a USING (branch_code)
LEFT JOIN (
    SELECT branch_code, count(*) AS txns, sum(amount) AS amount, count(*) FILTER (is_fraud) AS frauds
    FROM silver_transactions WHERE status = 'SUCCESS' GROUP BY ALL
) t USING (branch_code)
