-- All borrowers ranked by loan and card exposure.
SELECT *, row_number() OVER largest_first AS place,
       CAST(sum(exposure) OVER largest_first AS DOUBLE) / CAST(sum(exposure) OVER () AS DOUBLE) AS cumulative_share
FROM (
    SELECT customer_id, CAST(sum(lent) AS DECIMAL(28, 2)) AS loan_exposure,
           CAST(sum(granted) AS DECIMAL(28, 2)) AS card_exposure,
           CAST(loan_exposure + card_exposure AS DECIMAL(28, 2)) AS exposure
    FROM (
        SELECT customer_id, outstanding AS lent, 0 AS granted FROM loans WHERE status = 'ACTIVE' AND outstanding > 0
        UNION ALL
        SELECT customer_id, 0, credit_limit FROM cards WHERE status = 'ACTIVE' AND credit_limit > 0
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
WINDOW largest_first AS (ORDER BY exposure DESC, customer_id)
