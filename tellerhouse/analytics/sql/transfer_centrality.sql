-- Weighted PageRank of the accounts after twenty iterations.
-- uses: internal_transfers
WITH RECURSIVE shares AS (
    SELECT payer, payee,
           CAST(sum(amount) AS DOUBLE) / CAST(sum(sum(amount)) OVER (PARTITION BY payer) AS DOUBLE) AS share
    FROM internal_transfers GROUP BY payer, payee
), nodes AS (
    SELECT account_id, account_id NOT IN (SELECT payer FROM shares) AS pays_nobody
    FROM (SELECT payer AS account_id FROM shares UNION SELECT payee FROM shares)
), routes AS (
    SELECT *, false AS pays_nobody FROM shares UNION ALL SELECT account_id, account_id, 0, pays_nobody FROM nodes
), scores (iteration, account_id, score) AS (
    SELECT 0, account_id, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, payee,
           0.85 * sum(score * share) + (0.15 + 0.85 * sum(sum(if(pays_nobody, score, 0))) OVER ()) / count(*) OVER ()
    FROM scores JOIN routes ON payer = account_id
    WHERE iteration < 20
    GROUP BY iteration, payee
)
SELECT account_id, score, (SELECT count(*) FROM shares WHERE payee = account_id) AS payer_count
FROM scores
WHERE iteration = 20
