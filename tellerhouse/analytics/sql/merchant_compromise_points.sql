-- Merchants that several accounts paid by card in the thirty days before their first fraud.
-- uses: live_ledger
WITH merchants AS (
    SELECT counterparty_account AS merchant, count(DISTINCT account_id) AS accounts,
           count(DISTINCT account_id) FILTER (defrauded_on - txn_date BETWEEN 1 AND 30) AS victims
    FROM live_ledger
    LEFT JOIN (
        SELECT account_id, min(txn_date) AS defrauded_on
        FROM live_ledger WHERE txn_id IN (SELECT txn_id FROM fraud_labels WHERE is_fraud = 1) GROUP BY ALL
    ) USING (account_id)
    WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND amount > 0 AND channel IN ('POS', 'ECOM')
      AND counterparty_account IS NOT NULL AND txn_ts IS NOT NULL
    GROUP BY ALL
)
SELECT merchant, accounts, victims, accounts * rate AS expected_victims,
       (victims - expected_victims) / nullif(sqrt(expected_victims * (1 - rate)), 0) AS z_score
FROM (SELECT *, sum(victims) OVER () / sum(accounts) OVER () AS rate FROM merchants)
WHERE victims >= 2
