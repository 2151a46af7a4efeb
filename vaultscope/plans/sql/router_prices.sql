WITH {state},
q AS (SELECT contract, arg, block, value FROM st WHERE field = 'getAmountsOut'),
series AS (SELECT contract, arg, min(block) AS fb FROM q GROUP BY ALL),
probes AS (SELECT s.contract, s.arg, b.block FROM series s JOIN blocks b ON b.block >= s.fb),
px AS (
  SELECT p.arg AS token, p.contract AS venue, p.block,
         CASE WHEN q.value <> 0 THEN CAST(q.value AS DOUBLE) / 1e6 / (0.997 * 0.997) END AS price
  FROM probes p ASOF LEFT JOIN q ON q.contract = p.contract AND q.arg = p.arg AND p.block >= q.block
),
best AS (SELECT token, block, min(venue) AS v FROM px WHERE price IS NOT NULL GROUP BY ALL)
SELECT px.token, px.venue, px.block, px.price, coalesce(px.venue = best.v, false) AS preferred
FROM px LEFT JOIN best USING (token, block)
