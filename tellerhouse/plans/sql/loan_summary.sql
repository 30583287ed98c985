-- Active loans per customer.
SELECT customer_id, count(loan_id) AS active_loans, TRY_CAST(sum(outstanding) AS DECIMAL(18, 2)) AS loan_outstanding,
       TRY_CAST(sum(emi) AS DECIMAL(18, 2)) AS monthly_emi, max(dpd) AS max_dpd
FROM loans
WHERE status = 'ACTIVE'
GROUP BY ALL
