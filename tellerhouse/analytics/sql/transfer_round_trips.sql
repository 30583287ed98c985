-- Circles of three accounts.
-- uses: internal_transfers
WITH links AS (SELECT payer, payee, CAST(sum(amount) AS DECIMAL(28, 2)) AS total FROM internal_transfers GROUP BY ALL)
SELECT ab.payer AS account_a, bc.payer AS account_b, ca.payer AS account_c,
       least(ab.total, bc.total, ca.total) AS circled_amount
FROM links ab
JOIN links bc ON bc.payer = ab.payee
JOIN links ca ON ca.payer = bc.payee AND ca.payee = ab.payer
WHERE ab.payer < bc.payer AND ab.payer < ca.payer
