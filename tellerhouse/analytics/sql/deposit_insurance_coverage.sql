-- Each depositor's insured and uninsured money, with joint accounts in equal parts.
WITH held AS (
    SELECT list(DISTINCT customer_id) AS holders, CAST(CAST(max(balance) AS DECIMAL(28, 2)) * 100 AS HUGEINT) AS cents
    FROM accounts
    WHERE status <> 'CLOSED' AND balance > 0 AND account_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY account_id
)
SELECT customer_id, count(*) AS account_count,
       CAST(CAST(sum(part) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS deposits, least(deposits, 500000) AS insured,
       CAST(deposits - insured AS DECIMAL(28, 2)) AS uninsured
FROM (SELECT unnest(holders) AS customer_id, (2 * cents + len(holders)) // (2 * len(holders)) AS part FROM held)
GROUP BY customer_id
