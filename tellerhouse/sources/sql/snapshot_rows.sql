-- Every row of every snapshot of the published table.
-- uses: ledger_versions, ledger_commits
SELECT held.snapshot_id, held.commit_no, held.commit_no = (SELECT count(*) FROM ledger_commits) AS is_latest, v.*
FROM ledger_versions v
JOIN ledger_commits added ON added.snapshot_id = v.added_snapshot_id
LEFT JOIN ledger_commits removed ON removed.snapshot_id = v.removed_snapshot_id
JOIN ledger_commits held ON held.commit_no >= added.commit_no
WHERE removed.commit_no IS NULL OR removed.commit_no > held.commit_no
