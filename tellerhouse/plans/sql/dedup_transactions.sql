-- The first delivered copy of each transaction, and how often it was sent.
SELECT *, count(*) OVER (PARTITION BY txn_id) AS copies
FROM raw_txns
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY file_name, account_id NULLS FIRST, txn_ts NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
             channel NULLS FIRST, merchant_category NULLS FIRST, txn_type NULLS FIRST, counterparty_account NULLS FIRST,
             status NULLS FIRST, device_id NULLS FIRST, city NULLS FIRST
) = 1
