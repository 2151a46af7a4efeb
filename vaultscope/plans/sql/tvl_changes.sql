WITH {state},
{prices},
v AS (
  SELECT lower(trim(vault)) AS vault, lower(trim(price_token)) AS price_token, created, product, pow(10, decimals) AS unit,
         CASE product WHEN 'v2' THEN 'pricePerShare' ELSE 'getPricePerFullShare' END AS field,
         CASE product WHEN 'v2' THEN pow(10, decimals) ELSE 1e18 END AS scale
  FROM vaults WHERE product IN ('earn', 'v1', 'v2')
),
day AS (
  SELECT ts::DATE AS date, max(block) AS block FROM blocks
  WHERE ts::DATE < (SELECT max(ts)::DATE FROM blocks) GROUP BY ALL
),
probe AS (SELECT * FROM v JOIN day ON created < block OR (created = block AND product = 'v2')),
r AS (
  SELECT p.vault, p.block, a.value::DOUBLE / unit AS s, b.value::DOUBLE / scale AS p, x.price AS t FROM probe p
  ASOF LEFT JOIN (SELECT * FROM st WHERE field = 'totalSupply' AND arg = '') a ON a.contract = p.vault AND p.block >= a.block
  ASOF LEFT JOIN (SELECT * FROM st WHERE arg = '') b ON b.contract = p.vault AND b.field = p.field AND p.block >= b.block
  LEFT JOIN prices x ON x.token = p.price_token AND x.block = p.block
),
c AS (
  SELECT *, lag(s) OVER w AS s0, lag(p) OVER w AS p0, lag(t) OVER w AS t0, row_number() OVER w AS day
  FROM r WINDOW w AS (PARTITION BY vault ORDER BY block)
)
SELECT vault, block, s * p * t AS value, (s - s0) * p0 * t0 AS flows, s * (p - p0) * t0 AS earned, s * p * (t - t0) AS price_effect
FROM c WHERE day > 1
