-- Every account's statement lines with a running net total.
-- uses: live_ledger
SELECT *, CAST(sum(signed_amount) OVER (PARTITION BY account_id ORDER BY entry_no) AS DECIMAL(28, 2)) AS running_net
FROM (
    SELECT account_id,
           row_number() OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id NULLS FIRST, signed_amount) AS entry_no,
           txn_id, txn_ts, signed_amount
    FROM (
        SELECT *, CASE txn_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END AS signed_amount
        FROM live_ledger
    )
    WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND txn_ts IS NOT NULL AND signed_amount IS NOT NULL
)
