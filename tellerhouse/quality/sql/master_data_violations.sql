-- The master-data records that break a plausibility rule on 31 January 2026.
WITH records (feed, record_key, dates, codes, broken) AS (
    SELECT 'bank_customers', customer_id, [onboarded_date], [kyc_status, segment],
           [if(dob_year NOT BETWEEN 1916 AND 2026, 'IMPLAUSIBLE_AGE', NULL)]
    FROM bank_customers
    UNION ALL
    SELECT 'accounts', account_id, [open_date], [status],
           [if(status = 'CLOSED' AND balance <> 0, 'CLOSED_WITH_BALANCE', NULL)]
    FROM accounts
    UNION ALL
    SELECT 'loans', loan_id, [disbursed_date], [status, product],
           [if(dpd < 0, 'NEGATIVE_ARREARS', NULL),
            if(status = 'ACTIVE' AND emi * 1200 < outstanding * interest_rate, 'NEVER_REPAID', NULL)]
    FROM loans
    UNION ALL
    SELECT 'cards', card_id, [issue_date, expiry_date], [status],
           [if(status = 'ACTIVE' AND TRY_CAST(regexp_extract(expiry_date, '^\d{4}-\d\d-\d\d$') AS DATE) < '2026-01-31',
               'ACTIVE_PAST_EXPIRY', NULL)]
    FROM cards
)
SELECT feed, record_key, rule, count(*) AS row_count
FROM (
    SELECT feed, record_key,
           unnest(list_distinct(
               broken
               || ['UNREADABLE_DATE' FOR d IN dates
                   IF d IS NOT NULL AND TRY_CAST(regexp_extract(d, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL]
               || ['MISCASED_CODE' FOR c IN codes IF c <> upper(trim(c, ' '))]
           )) AS rule
    FROM records
)
GROUP BY ALL
