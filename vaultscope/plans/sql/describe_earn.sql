WITH {state},
{prices},
probe AS (
  SELECT lower(trim(v.vault)) AS vault, lower(trim(v.price_token)) AS price_token, pow(10, v.decimals) AS unit, b.block
  FROM vaults v JOIN blocks b ON b.block > v.created WHERE v.product = 'earn'
),
r AS (
  SELECT p.*, ts.value AS ts, av.value AS av, po.value AS po, sp.value AS sp FROM probe p
  ASOF LEFT JOIN (SELECT * FROM st WHERE field = 'totalSupply' AND arg = '') ts ON ts.contract = p.vault AND p.block >= ts.block
  ASOF LEFT JOIN (SELECT * FROM st WHERE field = 'available' AND arg = '') av ON av.contract = p.vault AND p.block >= av.block
  ASOF LEFT JOIN (SELECT * FROM st WHERE field = 'pool' AND arg = '') po ON po.contract = p.vault AND p.block >= po.block
  ASOF LEFT JOIN s_gpfs sp ON sp.contract = p.vault AND p.block >= sp.block
)
SELECT r.vault, r.block, ts::DOUBLE / unit AS total_supply, av::DOUBLE / unit AS available_balance,
       po::DOUBLE / unit AS pooled_balance, sp::DOUBLE / 1e18 AS price_per_share, x.price AS token_price,
       po::DOUBLE / unit * x.price AS tvl
FROM r LEFT JOIN prices x ON x.token = r.price_token AND x.block = r.block
