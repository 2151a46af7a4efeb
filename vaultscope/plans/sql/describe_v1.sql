WITH {state},
{prices},
probe AS (
  SELECT lower(trim(v.vault)) AS vault, lower(trim(v.price_token)) AS price_token, pow(10, v.decimals) AS unit, b.block
  FROM vaults v JOIN blocks b ON b.block > v.created WHERE v.product = 'v1'
),
role AS (
  SELECT lower(trim(target)) AS vault, block, max(lower(trim(contract))) AS strategy
  FROM contract_roles WHERE role = 'v1_strategy' GROUP BY ALL
),
held AS (
  SELECT lower(trim(contract)) AS contract, block, max(value) AS value
  FROM position_reads WHERE field = 'balanceOf' AND arg = '' GROUP BY ALL
),
r AS (
  SELECT p.*, ba.value AS ba, ts.value AS ts, av.value AS av, sp.value AS sp, ro.strategy FROM probe p
  ASOF LEFT JOIN (SELECT * FROM st WHERE field = 'balance' AND arg = '') ba ON ba.contract = p.vault AND p.block >= ba.block
  ASOF LEFT JOIN (SELECT * FROM st WHERE field = 'totalSupply' AND arg = '') ts ON ts.contract = p.vault AND p.block >= ts.block
  ASOF LEFT JOIN (SELECT * FROM st WHERE field = 'available' AND arg = '') av ON av.contract = p.vault AND p.block >= av.block
  ASOF LEFT JOIN s_gpfs sp ON sp.contract = p.vault AND p.block >= sp.block
  ASOF LEFT JOIN role ro ON ro.vault = p.vault AND p.block >= ro.block
)
SELECT r.vault, r.block, r.strategy, ba::DOUBLE / unit AS vault_balance, ts::DOUBLE / unit AS vault_total,
       h.value::DOUBLE / unit AS strategy_balance, av::DOUBLE / unit AS available, sp::DOUBLE / 1e18 AS share_price,
       x.price AS token_price, ba::DOUBLE / unit * x.price AS tvl
FROM r ASOF LEFT JOIN held h ON h.contract = r.strategy AND r.block >= h.block
LEFT JOIN prices x ON x.token = r.price_token AND x.block = r.block
WHERE sp <> 0
