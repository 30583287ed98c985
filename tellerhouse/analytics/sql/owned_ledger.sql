-- The live transactions, once for each distinct owner of their account.
-- uses: live_ledger
SELECT *
FROM live_ledger
JOIN (SELECT DISTINCT account_id, customer_id FROM accounts WHERE customer_id IS NOT NULL) USING (account_id)
