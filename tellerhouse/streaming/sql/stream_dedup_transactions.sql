-- Deduplicating as files arrive keeps the same copies as deduplicating them all at once.
-- uses: dedup_transactions
SELECT * EXCLUDE (copies) FROM dedup_transactions
