-- The commits of the published table, with the rows that each added, removed and held.
-- uses: snapshot_rows
SELECT c.*,
       (SELECT count(*) FROM ledger_txns WHERE added_snapshot_id = c.snapshot_id) AS added_rows,
       (SELECT count(*) FROM ledger_txns WHERE removed_snapshot_id = c.snapshot_id) AS removed_rows,
       (SELECT count(*) FROM snapshot_rows WHERE snapshot_id = c.snapshot_id) AS total_rows
FROM ledger_commits c
