-- Successful spend per city. The mean is worked out in whole cents, to round exactly.
-- uses: live_ledger
SELECT city, txn_count, CAST(total AS DECIMAL(29, 2)) AS total_amount,
       CAST(CAST(sign(total) * ((CAST(abs(total) * 200 AS HUGEINT) + amounts) // (2 * amounts))
                 AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(19, 2)) AS avg_amount
FROM (
    SELECT city, count(*) AS txn_count, sum(amount) AS total, nullif(count(amount), 0) AS amounts
    FROM live_ledger
    WHERE status = 'SUCCESS'
    GROUP BY city
)
