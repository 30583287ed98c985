-- Exposure per group of customers who share accounts.
-- uses: credit_exposure_concentration
WITH RECURSIVE access AS (
    FROM (SELECT customer_id, account_id FROM accounts UNION SELECT customer_id, account_id FROM cards)
    WHERE COLUMNS(*) IS NOT NULL
), connected (customer_id, other) AS (
    SELECT customer_id, customer_id FROM access
    UNION
    SELECT c.customer_id, b.customer_id
    FROM connected c JOIN access a ON a.customer_id = c.other JOIN access b USING (account_id)
)
SELECT group_id, count(*) AS members, count(e.exposure) AS borrowers,
       CAST(sum(e.exposure) AS DECIMAL(28, 2)) AS exposure, max(e.exposure) AS largest_exposure
FROM (SELECT customer_id, min(other) AS group_id FROM connected GROUP BY ALL)
LEFT JOIN credit_exposure_concentration e USING (customer_id)
GROUP BY group_id
HAVING members > 1 AND borrowers > 0
