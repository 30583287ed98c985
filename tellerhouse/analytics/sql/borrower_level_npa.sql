-- Each product's non-performing ratio by loan and by borrower. Percentages are worked out in whole cents.
WITH products AS (
    SELECT product, CAST(coalesce(sum(outstanding), 0) AS DECIMAL(28, 2)) AS owed,
           CAST(coalesce(sum(outstanding) FILTER (dpd > 90), 0) AS DECIMAL(28, 2)) AS npa,
           CAST(coalesce(sum(outstanding) FILTER (is_tainted), 0) AS DECIMAL(28, 2)) AS tainted,
           count(DISTINCT customer_id) FILTER (is_tainted) AS tainted_borrowers,
           nullif(CAST(abs(owed) * 100 AS HUGEINT), 0) AS cents
    FROM (
        SELECT *, dpd > 90 OR customer_id IN (SELECT customer_id FROM loans WHERE status = 'ACTIVE' AND dpd > 90)
                   AS is_tainted
        FROM loans WHERE status = 'ACTIVE'
    )
    GROUP BY product
)
SELECT product, owed AS outstanding, npa AS npa_outstanding, tainted AS tainted_outstanding, tainted_borrowers,
       CAST(CAST(coalesce(sign(npa) * sign(owed)
                          * ((CAST(abs(npa) * 2000000 AS HUGEINT) + cents) // (2 * cents)), 0)
                 AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(25, 2)) AS gnpa_pct,
       CAST(CAST(coalesce(sign(tainted) * sign(owed)
                          * ((CAST(abs(tainted) * 2000000 AS HUGEINT) + cents) // (2 * cents)), 0)
                 AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(25, 2)) AS borrower_gnpa_pct
FROM products
