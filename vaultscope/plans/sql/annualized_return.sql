WITH {state},
bounds AS (SELECT min(block) AS b0, max(block) AS b1 FROM blocks),
v AS (
  SELECT lower(trim(vault)) AS vault,
         CASE WHEN product = 'v2' THEN 'pricePerShare' ELSE 'getPricePerFullShare' END AS field
  FROM vaults
),
sp AS (SELECT DISTINCT v.vault, v.field FROM v JOIN st ON st.contract = v.vault AND st.field = v.field AND st.arg = ''),
p AS (
  SELECT sp.vault,
         (SELECT value FROM st WHERE st.contract = sp.vault AND st.field = sp.field AND st.arg = ''
            AND st.block <= bounds.b0 ORDER BY st.block DESC LIMIT 1) AS p0,
         (SELECT value FROM st WHERE st.contract = sp.vault AND st.field = sp.field AND st.arg = ''
            AND st.block <= bounds.b1 ORDER BY st.block DESC LIMIT 1) AS p1,
         bounds.b0, bounds.b1
  FROM sp, bounds
)
SELECT vault, p0, p1,
       CASE WHEN p0 IS NULL OR p1 IS NULL THEN NULL
            ELSE (p1::DOUBLE - p0::DOUBLE) / (CASE WHEN p0 = 0 THEN 1 ELSE p0::DOUBLE END) / (b1 - b0)
                 * (86400 / 13.25) * 365 END AS apr
FROM p
