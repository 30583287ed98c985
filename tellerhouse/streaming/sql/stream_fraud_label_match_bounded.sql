-- Card payments with their fraud reports of the next 30 local days, and whether both came within 72 hours.
SELECT auth_id, card_id, make_timestamp(epoch_us(t.txn_ts)) AS txn_ts, amount, channel, fraud_type,
       make_timestamp(epoch_us(l.reported_at)) AS reported_at,
       CAST(CAST(make_timestamp(epoch_us(l.reported_at)) + INTERVAL 330 MINUTE AS DATE)
            - CAST(make_timestamp(epoch_us(t.txn_ts)) + INTERVAL 330 MINUTE AS DATE) AS INTEGER) AS delay_days,
       CASE WHEN epoch_us(t.received_at) - epoch_us(t.txn_ts) BETWEEN 0 AND 259200000000
             AND epoch_us(l.received_at) - epoch_us(l.reported_at) BETWEEN 0 AND 259200000000
            THEN 'STREAM' ELSE 'CATCH_UP' END AS matched_in
FROM card_txns t JOIN card_fraud_labels l USING (auth_id)
WHERE is_fraud = 1 AND delay_days BETWEEN 0 AND 30
