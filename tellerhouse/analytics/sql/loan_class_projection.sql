-- The latest extract's loans per class over the next twelve months.
-- uses: loan_roll_rates
WITH RECURSIVE states (asset_class) AS (
    SELECT unnest(['STANDARD', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA', 'OUT'])
), observed AS (
    SELECT from_class, to_class, loan_count / sum(loan_count) OVER (PARTITION BY from_class) AS probability
    FROM loan_roll_rates WHERE from_class <> 'OUT'
), odds AS (
    SELECT * FROM observed
    UNION ALL
    SELECT asset_class, asset_class, CAST(asset_class NOT IN (SELECT from_class FROM observed) AS DOUBLE) FROM states
), expected (months_ahead, asset_class, expected_loans) AS (
    SELECT 0, asset_class,
           CAST((SELECT count(*) FROM loan_states
                 WHERE next_date IS NULL AND asset_class = nullif(s.asset_class, 'OUT')) AS DOUBLE)
    FROM states s
    UNION ALL
    SELECT months_ahead + 1, to_class, sum(expected_loans * probability)
    FROM expected JOIN odds ON from_class = asset_class
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM expected WHERE months_ahead > 0
