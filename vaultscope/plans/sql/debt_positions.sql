WITH r AS (
  SELECT lower(trim(contract)) AS platform, lower(trim(arg)) AS treasury, field, block, max(value) AS value
  FROM position_reads WHERE field IN ('debt', 'collateral') GROUP BY ALL
),
pair AS (SELECT platform, treasury, min(block) AS first_read FROM r GROUP BY ALL),
day AS (
  SELECT ts::DATE AS date, max(block) AS block FROM blocks
  WHERE ts::DATE < (SELECT max(ts)::DATE FROM blocks) GROUP BY ALL
),
probe AS (SELECT * FROM pair JOIN day ON block >= first_read)
SELECT p.date, p.platform, p.treasury, p.block, d.value AS debt, c.value AS collateral FROM probe p
ASOF LEFT JOIN (SELECT * FROM r WHERE field = 'debt') d
  ON d.platform = p.platform AND d.treasury = p.treasury AND p.block >= d.block
ASOF LEFT JOIN (SELECT * FROM r WHERE field = 'collateral') c
  ON c.platform = p.platform AND c.treasury = p.treasury AND p.block >= c.block
