-- Each customer's inflow, outflow and net flow per month.
-- uses: owned_ledger
WITH months AS (
    SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
           CAST(coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0) AS DECIMAL(28, 2)) AS inflow,
           CAST(coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0) AS DECIMAL(28, 2)) AS outflow,
           CAST(inflow - outflow AS DECIMAL(28, 2)) AS net_flow
    FROM owned_ledger
    WHERE status = 'SUCCESS' AND txn_type IN ('CREDIT', 'DEBIT') AND txn_ts IS NOT NULL
    GROUP BY customer_id, month_start
)
SELECT m.*, CAST(m.net_flow - earlier.net_flow AS DECIMAL(28, 2)) AS net_change
FROM months m
LEFT JOIN months earlier
    ON earlier.customer_id = m.customer_id AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
