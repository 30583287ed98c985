-- Each account's lowest, highest and mean end-of-day balance in January 2026, from all 31 days.
-- uses: silver_transactions
WITH movements AS (
    SELECT account_id, day(posting_date) AS day_no,
           sum(CASE txn_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END) AS net
    FROM silver_transactions
    WHERE status = 'SUCCESS' AND posting_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
    GROUP BY ALL
), balances AS (
    SELECT d.account_id, d.closing_balance, d.day_no, d.closing_balance - coalesce(sum(m.net), 0) AS balance
    FROM (
        SELECT *, unnest(range(1, 32)) AS day_no
        FROM (SELECT account_id, max(balance) AS closing_balance FROM accounts GROUP BY ALL)
        WHERE account_id IS NOT NULL AND closing_balance IS NOT NULL
    ) d
    LEFT JOIN movements m ON m.account_id = d.account_id AND m.day_no > d.day_no
    GROUP BY d.account_id, d.closing_balance, d.day_no
)
SELECT account_id, closing_balance, CAST(min(balance) AS DECIMAL(28, 2)) AS min_balance,
       CAST(max(balance) AS DECIMAL(28, 2)) AS max_balance,
       CAST(CAST(sign(sum(balance)) * ((CAST(abs(sum(balance)) * 200 AS HUGEINT) + 31) // 62) AS DECIMAL(30, 0)) * 0.01
            AS DECIMAL(28, 2)) AS avg_balance
FROM balances
GROUP BY ALL
