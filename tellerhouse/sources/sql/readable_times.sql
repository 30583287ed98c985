-- Each readable time in the transaction feeds, with the UTC time that it stands for.
SELECT txn_ts AS written,
       TRY_CAST(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') || part.fraction[:7] AS TIMESTAMP)
           - to_minutes(coalesce(
               TRY_CAST(part.sign || part.hours AS INTEGER) * 60 + TRY_CAST(part.sign || part.minutes AS INTEGER), 0
           )) AS instant
FROM (
    SELECT txn_ts,
           regexp_extract(
               trim(txn_ts, ' '),
               '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
           ) AS part
    FROM (SELECT txn_ts FROM raw_txns UNION SELECT txn_ts FROM txn_updates)
)
WHERE part.day <> ''
