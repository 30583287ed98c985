-- Active loans by their borrower's relationship tier and by product.
-- uses: silver_loans, gold_customer_profile
SELECT p.relationship_tier, l.product, count(DISTINCT customer_id) AS borrowers,
       count(DISTINCT customer_id) FILTER (p.flagged) AS flagged_borrowers,
       count(DISTINCT customer_id) FILTER (p.cards > 0) AS cardholders, count(*) AS loan_rows,
       CAST(coalesce(sum(l.outstanding), 0) AS DECIMAL(28, 2)) AS outstanding,
       CAST(coalesce(sum(l.outstanding) FILTER (l.asset_class = 'NPA'), 0) AS DECIMAL(28, 2)) AS npa_outstanding
FROM silver_loans l
JOIN (
    SELECT customer_id, relationship_tier, bool_or(attention_flag) AS flagged, max(active_cards) AS cards
    FROM gold_customer_profile
    GROUP BY ALL
) p USING (customer_id)
WHERE l.status = 'ACTIVE'
GROUP BY ALL
