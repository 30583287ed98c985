-- Paying customers by the week of their first payment and the weeks since.
-- uses: owned_ledger
WITH weeks AS (
    SELECT customer_id, CAST(date_trunc('week', txn_date) AS DATE) AS monday,
           min(monday) OVER (PARTITION BY customer_id) AS cohort_week
    FROM owned_ledger
    WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND amount > 0 AND txn_ts IS NOT NULL
), cells AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS size,
           unnest(generate_series(0, ((SELECT max(monday) FROM weeks) - cohort_week) // 7)) AS later
    FROM weeks
    GROUP BY cohort_week
)
SELECT c.cohort_week, CAST(later AS INTEGER) AS weeks_later, count(DISTINCT customer_id) AS active_customers,
       active_customers / size AS retained_share
FROM cells c LEFT JOIN weeks w ON w.cohort_week = c.cohort_week AND w.monday - c.cohort_week = 7 * later
GROUP BY c.cohort_week, later, size
