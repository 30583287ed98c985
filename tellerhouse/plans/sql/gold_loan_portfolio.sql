-- The matrix of products by asset class. Percentages are worked out in whole cents, to round exactly.
-- uses: silver_loans
WITH book AS (
    SELECT *, CAST(CAST(outstanding AS DECIMAL(28, 2)) * 100 AS HUGEINT) AS cents
    FROM silver_loans WHERE status = 'ACTIVE'
), cells AS (
    SELECT p.product, c.asset_class,
           (SELECT count(loan_id) FROM book WHERE product = p.product AND asset_class = c.asset_class) AS loan_count,
           (SELECT coalesce(sum(cents), 0) FROM book WHERE product = p.product AND asset_class = c.asset_class) AS own,
           (SELECT coalesce(sum(cents), 0) FROM book WHERE product = p.product AND asset_class = 'NPA') AS npa,
           (SELECT nullif(sum(cents), 0) FROM book WHERE product = p.product) AS whole
    FROM (SELECT DISTINCT product FROM book) p, (SELECT DISTINCT asset_class FROM book) c
)
SELECT product, asset_class, loan_count,
       coalesce(try_cast(CAST(own AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(18, 2)), 0) AS outstanding,
       CAST(CAST(coalesce(sign(own) * sign(whole) * ((20000 * abs(own) + abs(whole)) // (2 * abs(whole))), 0)
                 AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(25, 2)) AS share_pct,
       CAST(CAST(coalesce(sign(npa) * sign(whole) * ((20000 * abs(npa) + abs(whole)) // (2 * abs(whole))), 0)
                 AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(25, 2)) AS gnpa_pct
FROM cells
