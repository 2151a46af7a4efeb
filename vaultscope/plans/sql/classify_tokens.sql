WITH {state},
tk AS (SELECT lower(trim(token)) AS token, kind, lower(trim(feed)) AS feed FROM tokens)
SELECT t.token, CASE
  WHEN t.kind = 'stable' THEN 'stable'
  WHEN t.feed IS NOT NULL AND EXISTS (SELECT 1 FROM st WHERE st.contract = t.feed AND st.field = 'latestAnswer') THEN 'oracle'
  WHEN EXISTS (SELECT 1 FROM vaults v WHERE lower(trim(v.vault)) = t.token AND v.product IN ('v1', 'v2', 'earn', 'special')) THEN 'vault'
  WHEN EXISTS (SELECT 1 FROM st WHERE st.contract = t.token AND st.field = 'get_virtual_price') THEN 'stable_swap_lp'
  WHEN EXISTS (SELECT 1 FROM st WHERE st.contract = t.token AND st.field = 'exchangeRateStored') THEN 'lending'
  WHEN EXISTS (SELECT 1 FROM st WHERE st.arg = t.token AND st.field = 'getAmountsOut') THEN 'router'
  ELSE 'plain' END AS method
FROM tk t
