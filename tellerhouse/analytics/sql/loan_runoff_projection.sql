-- The active loans' schedules, loan by loan in whole cents, summed per product and month.
WITH RECURSIVE schedule (product, instalment, rate, month_no, interest, repaid, balance) AS (
    SELECT product, CAST(CAST(emi AS DECIMAL(28, 2)) * 100 AS HUGEINT),
           CAST(CAST(interest_rate AS DECIMAL(28, 2)) * 100 AS HUGEINT), 0, CAST(0 AS HUGEINT), CAST(0 AS HUGEINT),
           CAST(CAST(outstanding AS DECIMAL(28, 2)) * 100 AS HUGEINT)
    FROM loans
    WHERE status = 'ACTIVE' AND outstanding > 0 AND emi > 0 AND interest_rate >= 0
    UNION ALL
    SELECT product, instalment, rate, month_no + 1, (balance * rate + 60000) // 120000 AS due,
           least(greatest(instalment - due, 0), balance) AS paid, balance - paid
    FROM schedule
    WHERE balance > 0 AND month_no < 360
)
SELECT product, month_no, count(*) AS loan_count,
       CAST(CAST(sum(interest) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS interest_due,
       CAST(CAST(sum(repaid) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS principal_repaid,
       CAST(CAST(sum(balance) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS closing_balance
FROM schedule
WHERE month_no > 0
GROUP BY ALL
