-- Each branch's ten highest-spending customers.
-- uses: silver_transactions
SELECT branch_code,
       CAST(row_number() OVER (PARTITION BY branch_code ORDER BY sum(amount) DESC, customer_id) AS INTEGER) AS place,
       customer_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS debit_amount,
       CAST(sum(amount) AS DOUBLE) / CAST(sum(sum(amount)) OVER (PARTITION BY branch_code) AS DOUBLE) AS branch_share
FROM silver_transactions
WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND amount > 0 AND branch_code IS NOT NULL
GROUP BY branch_code, customer_id
QUALIFY place <= 10
