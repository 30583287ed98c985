-- Accounts and total balance per customer.
SELECT customer_id, count(account_id) AS num_accounts,
       TRY_CAST(sum(balance) FILTER (status <> 'CLOSED') AS DECIMAL(18, 2)) AS total_balance
FROM accounts
GROUP BY ALL
