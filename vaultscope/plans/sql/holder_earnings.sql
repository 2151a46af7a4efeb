WITH {clean_transfers},
{state},
v AS (
  SELECT lower(trim(vault)) AS vault, pow(10, decimals) AS unit,
         CASE product WHEN 'v2' THEN 'pricePerShare' ELSE 'getPricePerFullShare' END AS field,
         CASE product WHEN 'v2' THEN pow(10, decimals) ELSE 1e18 END AS scale
  FROM vaults WHERE product IN ('earn', 'v1', 'v2')
),
leg AS (
  SELECT token AS vault, block, sender AS holder, -1 AS side, value FROM clean
  UNION ALL SELECT token, block, receiver, 1, value FROM clean
),
priced AS (
  SELECT l.vault, l.holder, l.side, l.value, l.value::DOUBLE / l.unit * s.value::DOUBLE / l.scale AS worth
  FROM (SELECT * FROM leg JOIN v USING (vault)) l
  ASOF LEFT JOIN st s ON s.contract = l.vault AND s.field = l.field AND l.block >= s.block
  WHERE l.holder <> l.vault AND l.holder <> '0x' || repeat('0', 40)
),
held AS (
  SELECT vault, holder, sum(side * value)::DECIMAL(38,0) AS shares,
    CASE WHEN NOT coalesce(bool_or(worth IS NULL) FILTER (WHERE side = 1), false)
         THEN coalesce(sum(worth) FILTER (WHERE side = 1), 0) END AS invested,
    CASE WHEN NOT coalesce(bool_or(worth IS NULL) FILTER (WHERE side = -1), false)
         THEN coalesce(sum(worth) FILTER (WHERE side = -1), 0) END AS withdrawn
  FROM priced GROUP BY ALL
),
latest AS (
  SELECT v.vault, v.unit, arg_max_null(s.value, s.block)::DOUBLE / v.scale AS price
  FROM v LEFT JOIN st s ON s.contract = v.vault AND s.field = v.field AND s.block <= (SELECT max(block) FROM blocks)
  GROUP BY v.vault, v.unit, v.scale
)
SELECT vault, holder, shares, invested, withdrawn, shares::DOUBLE / unit * price AS value,
       round(shares::DOUBLE / unit * price + withdrawn - invested, 6) + 0 AS profit
FROM held JOIN latest USING (vault)
