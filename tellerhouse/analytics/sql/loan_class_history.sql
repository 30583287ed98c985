-- The periods that each loan spent in a class.
-- uses: loan_states
WITH changes AS (
    SELECT *, asset_class IS DISTINCT FROM lag(asset_class) OVER (PARTITION BY loan_id ORDER BY extract_date) AS changed
    FROM loan_states
)
SELECT loan_id, min(extract_date) AS valid_from, arg_max_null(next_date, extract_date) AS valid_to, asset_class,
       max(dpd) AS peak_dpd, valid_to IS NULL AS is_current
FROM (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY loan_id ORDER BY extract_date) AS period FROM changes)
WHERE asset_class <> 'OUT'
GROUP BY loan_id, asset_class, period
