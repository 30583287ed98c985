-- Active loans per product and asset class.
-- uses: silver_loans
SELECT product, asset_class, count(loan_id) AS loans, CAST(sum(outstanding) AS DECIMAL(28, 2)) AS owed
FROM silver_loans
WHERE status = 'ACTIVE'
GROUP BY ALL
