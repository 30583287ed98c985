-- The summary row of the reporting job.
-- uses: snapshot_rows, daily_channel_spend, top_cities
SELECT (SELECT count(*) FROM ledger_commits) AS snapshot_count,
       (SELECT snapshot_id FROM ledger_commits WHERE commit_no = 1) AS oldest_snapshot_id,
       (SELECT count(*) FROM snapshot_rows WHERE commit_no = 1) AS oldest_rows,
       (SELECT count(*) FROM snapshot_rows WHERE is_latest) AS latest_rows,
       (SELECT count(*) FROM daily_channel_spend) AS daily_rows,
       (SELECT sum(total_amount) FROM daily_channel_spend) AS daily_total,
       (SELECT count(*) FROM top_cities) AS city_rows,
       (SELECT sum(total_amount) FROM top_cities) AS city_total
