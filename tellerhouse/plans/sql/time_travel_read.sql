-- The published table as of its oldest snapshot.
-- uses: snapshot_rows
SELECT * EXCLUDE (snapshot_id, commit_no, is_latest, added_snapshot_id, removed_snapshot_id, txn_date)
FROM snapshot_rows
WHERE commit_no = 1
