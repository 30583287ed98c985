-- How loans move between classes from one extract to the next.
-- uses: loan_states
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY from_date, from_class) AS roll_rate
FROM (
    SELECT a.extract_date AS from_date, b.extract_date AS to_date, a.asset_class AS from_class,
           b.asset_class AS to_class, count(*) AS loan_count
    FROM loan_states a
    JOIN loan_states b ON b.loan_id = a.loan_id AND b.extract_date = a.next_date
    WHERE a.asset_class <> 'OUT' OR b.asset_class <> 'OUT'
    GROUP BY ALL
)
