-- The kept commits of the published table, numbered in order.
SELECT snapshot_id, make_timestamp(epoch_us(committed_at)) AS committed_at, operation,
       CAST(row_number() OVER (ORDER BY committed_at, snapshot_id) AS INTEGER) AS commit_no
FROM ledger_snapshots
