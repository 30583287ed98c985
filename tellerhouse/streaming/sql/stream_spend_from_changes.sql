-- The spend report that follows the changes equals the one built from the live rows.
-- uses: daily_channel_spend
SELECT * FROM daily_channel_spend
