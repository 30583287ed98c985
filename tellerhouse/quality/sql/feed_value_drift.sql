-- Each day's distance from the whole feed, as half the summed absolute differences of the values' shares.
-- uses: dated_raw_txns
WITH cells AS (
    FROM (
        SELECT ingest_date, channel, txn_type, status, currency,
               '1e' || (length(CAST(CAST(floor(abs(amount)) AS BIGINT) AS VARCHAR)) - 1) AS amount
        FROM dated_raw_txns
    )
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingest_date))))
), compared AS (
    SELECT d.*, v.content,
           (SELECT count(*) FROM cells c
            WHERE c.ingest_date IS NOT DISTINCT FROM d.ingest_date AND c.column_name = d.column_name
              AND c.content IS NOT DISTINCT FROM v.content) / d.row_count
               - v.value_rows / (SELECT count(*) FROM raw_txns) AS excess
    FROM (SELECT ingest_date, column_name, count(*) AS row_count FROM cells GROUP BY ALL) d
    JOIN (SELECT column_name, content, count(*) AS value_rows FROM cells GROUP BY ALL) v USING (column_name)
)
SELECT ingest_date, column_name, row_count, sum(abs(excess)) / 2 AS drift,
       first(content ORDER BY excess DESC, content NULLS FIRST) AS most_grown
FROM compared
GROUP BY ALL
