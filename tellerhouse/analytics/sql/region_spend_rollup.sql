-- Successful volume and customers at every level of the branch network.
-- uses: silver_transactions
SELECT ['BRANCH', 'STATE', 'REGION', 'BANK'][bit_count(grouping(region, state, branch_code)) + 1] AS grain,
       region, state, branch_code, count(*) AS txn_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS txn_amount, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT coalesce(b.region, 'UNKNOWN') AS region, coalesce(b.state, 'UNKNOWN') AS state,
           coalesce(t.branch_code, 'UNKNOWN') AS branch_code, t.customer_id, t.amount
    FROM silver_transactions t
    LEFT JOIN (SELECT branch_code, min(region) AS region, min(state) AS state FROM branches GROUP BY ALL) b
        USING (branch_code)
    WHERE t.status = 'SUCCESS'
)
GROUP BY ROLLUP (region, state, branch_code)
HAVING count(*) > 0
