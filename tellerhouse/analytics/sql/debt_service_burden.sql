-- Each borrower's instalments against their mean monthly inflow over the whole period observed.
-- uses: loan_summary, customer_monthly_cashflow
SELECT customer_id, monthly_emi, max_dpd, monthly_inflow,
       CASE WHEN monthly_inflow > 0 THEN CAST(monthly_emi AS DOUBLE) / CAST(monthly_inflow AS DOUBLE) END AS burden,
       burden > 0.5 AS overstretched
FROM loan_summary
LEFT JOIN (
    SELECT customer_id,
           CAST(CAST(sign(sum(inflow)) * ((CAST(abs(sum(inflow)) * 200 AS HUGEINT) + months) // (2 * months))
                     AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(19, 2)) AS monthly_inflow
    FROM customer_monthly_cashflow,
         (SELECT date_diff('month', min(month_start), max(month_start)) + 1 AS months FROM customer_monthly_cashflow)
    GROUP BY customer_id, months
) USING (customer_id)
WHERE customer_id IS NOT NULL
