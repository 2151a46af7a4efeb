WITH {state},
d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, max(block) AS block, arg_max(ts, block) AS ts FROM blocks GROUP BY 1
),
days AS (SELECT block, ts FROM d WHERE date < (SELECT max(date) FROM d)),
head AS (SELECT max(block) AS h FROM blocks),
starts AS (
  SELECT days.block,
         (SELECT min(b.block) FROM blocks b
          WHERE b.ts = (SELECT min(b2.ts) FROM blocks b2 WHERE b2.ts > days.ts - INTERVAL 7 DAY)) AS first_after
  FROM days
),
b0 AS (SELECT block, CASE WHEN first_after = (SELECT h FROM head) THEN NULL ELSE first_after END AS b0 FROM starts),
pools AS (SELECT lower(trim(token)) AS token FROM tokens WHERE kind = 'curve_lp'),
g AS (SELECT p.token, b0.block, b0.b0 FROM pools p CROSS JOIN b0),
px AS (
  SELECT g.*,
    (SELECT value FROM st WHERE contract = g.token AND field = 'get_virtual_price' AND arg = '' AND st.block <= g.block
       ORDER BY st.block DESC LIMIT 1) AS p1,
    (SELECT value FROM st WHERE contract = g.token AND field = 'get_virtual_price' AND arg = '' AND st.block <= g.b0
       ORDER BY st.block DESC LIMIT 1) AS p0
  FROM g
),
r AS (
  SELECT *, CASE WHEN p0 IS NULL OR p1 IS NULL OR b0 IS NULL OR block = b0 THEN NULL
                 ELSE (p1::DOUBLE - p0::DOUBLE) / (CASE WHEN p0 = 0 THEN 1 ELSE p0::DOUBLE END) / (block - b0)
                      * (86400 / 13.25) * 365 END AS apr
  FROM px
)
SELECT token, block, CASE WHEN apr IS NULL THEN NULL ELSE pow(1 + apr / 365, 365) - 1 END AS pool_apy,
       CASE WHEN b0 IS NULL OR p0 IS NULL THEN 'no earlier price' END AS error
FROM r
