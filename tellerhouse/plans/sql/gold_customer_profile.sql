-- One profile per customer row.
-- uses: silver_transactions, silver_customers
WITH paid AS (
    SELECT * FROM silver_transactions WHERE status = 'SUCCESS'
), active_loans AS (
    SELECT * FROM loans WHERE status = 'ACTIVE'
), figures AS (
    SELECT c.customer_id, c.segment, c.risk_rating, c.kyc_status, c.age_band,
           (SELECT count(account_id) FROM accounts WHERE customer_id = c.customer_id) AS num_accounts,
           (SELECT coalesce(TRY_CAST(sum(balance) AS DECIMAL(18, 2)), 0) FROM accounts
            WHERE customer_id = c.customer_id AND status <> 'CLOSED') AS total_balance,
           (SELECT count(txn_id) FROM paid WHERE customer_id = c.customer_id) AS txn_count,
           (SELECT coalesce(TRY_CAST(sum(amount) AS DECIMAL(18, 2)), 0) FROM paid
            WHERE customer_id = c.customer_id AND txn_type = 'DEBIT') AS debit_amount,
           (SELECT coalesce(TRY_CAST(sum(amount) AS DECIMAL(18, 2)), 0) FROM paid
            WHERE customer_id = c.customer_id AND txn_type = 'CREDIT') AS credit_amount,
           coalesce((SELECT channel FROM paid WHERE customer_id = c.customer_id
                     GROUP BY channel ORDER BY count(txn_id) DESC, channel NULLS FIRST LIMIT 1), 'NONE')
               AS preferred_channel,
           (SELECT count(loan_id) FROM active_loans WHERE customer_id = c.customer_id) AS active_loans,
           (SELECT coalesce(TRY_CAST(sum(outstanding) AS DECIMAL(18, 2)), 0) FROM active_loans
            WHERE customer_id = c.customer_id) AS loan_outstanding,
           (SELECT coalesce(TRY_CAST(sum(emi) AS DECIMAL(18, 2)), 0) FROM active_loans
            WHERE customer_id = c.customer_id) AS monthly_emi,
           (SELECT max(dpd) FROM active_loans WHERE customer_id = c.customer_id) AS max_dpd,
           (SELECT count(card_id) FROM cards WHERE customer_id = c.customer_id AND status = 'ACTIVE') AS active_cards,
           (SELECT count(txn_id) FROM silver_transactions WHERE customer_id = c.customer_id AND is_fraud)
               AS fraud_txn_count
    FROM silver_customers c
)
SELECT *,
       CASE WHEN num_accounts = 0 THEN 'NO_ACCOUNT' WHEN total_balance >= 1000000 OR segment = 'WEALTH' THEN 'PLATINUM'
            WHEN total_balance >= 200000 THEN 'GOLD' ELSE 'SILVER' END AS relationship_tier,
       CASE WHEN max_dpd > 90 OR fraud_txn_count > 0 THEN true ELSE kyc_status <> 'VERIFIED' END AS attention_flag
FROM figures
