-- Each product's gross non-performing ratio.
-- uses: gold_loan_portfolio
SELECT DISTINCT product, gnpa_pct FROM gold_loan_portfolio
