WITH RECURSIVE {clean_transfers},
{state},
{prices},
wraps AS (
  SELECT token AS root, token AS dependent, 0 AS depth FROM tk
  UNION SELECT w.root, t.token, w.depth + 1 FROM wraps w JOIN tk t ON t.underlying = w.dependent WHERE w.depth < 4
),
day AS (SELECT ts::DATE AS date, max(block) AS block FROM blocks GROUP BY ALL),
needed AS (
  SELECT w.root AS token, c.block FROM clean c JOIN wraps w ON w.dependent = c.token
  UNION
  SELECT f.token, d.block FROM (SELECT token, min(block) AS first_block FROM clean GROUP BY ALL) f JOIN tk USING (token)
  JOIN day d ON d.block >= f.first_block WHERE d.date < (SELECT max(date) FROM day)
)
SELECT n.token, n.block, p.price FROM needed n JOIN prices p USING (token, block)
WHERE p.price IS NULL OR n.block NOT IN (SELECT block FROM day)
