-- The daily spend figures that changed after they were first published.
-- uses: snapshot_rows
WITH published AS (
    SELECT txn_date, channel, snapshot_id, commit_no, is_latest, count(*) AS txns,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
    FROM snapshot_rows
    WHERE status = 'SUCCESS'
    GROUP BY ALL
)
SELECT txn_date, channel, arg_min(snapshot_id, commit_no) AS first_snapshot_id, arg_min(txns, commit_no) AS first_count,
       arg_min(amount, commit_no) AS first_amount, coalesce(max(txns) FILTER (is_latest), 0) AS latest_count,
       coalesce(max(amount) FILTER (is_latest), 0) AS latest_amount
FROM published
GROUP BY txn_date, channel
HAVING first_count <> latest_count OR first_amount <> latest_amount
