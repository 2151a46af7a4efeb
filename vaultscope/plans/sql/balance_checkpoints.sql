WITH {clean_transfers},
legs AS (
  SELECT token, sender AS holder, block, -value AS d FROM clean
  UNION ALL
  SELECT token, receiver AS holder, block, value AS d FROM clean
),
per AS (SELECT token, holder, block, sum(d) AS d FROM legs GROUP BY ALL)
SELECT token, holder, block,
       CAST(sum(d) OVER (PARTITION BY token, holder ORDER BY block) AS DECIMAL(38,0)) AS balance
FROM per
