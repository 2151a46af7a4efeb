WITH {state},
e AS (
  SELECT DISTINCT block, log_index, lower(trim(vault)) AS vault, event, lower(trim(strategy)) AS strategy,
         lower(trim(old_strategy)) AS old_s, lower(trim(new_strategy)) AS new_s
  FROM strategy_events
),
a AS (
  SELECT vault, strategy AS s, block, log_index, 0 AS sub, true AS act FROM e WHERE event = 'StrategyAdded'
  UNION ALL SELECT vault, strategy, block, log_index, 0, false FROM e WHERE event = 'StrategyRevoked'
  UNION ALL SELECT vault, old_s, block, log_index, 0, false FROM e WHERE event = 'StrategyMigrated'
  UNION ALL SELECT vault, new_s, block, log_index, 1, true FROM e WHERE event = 'StrategyMigrated'
),
v AS (SELECT lower(trim(vault)) AS vault, created, pow(10, decimals) AS unit FROM vaults WHERE product = 'v2'),
active AS (
  SELECT a.vault, a.s AS strategy, b.block, any_value(v.unit) AS unit
  FROM a JOIN v USING (vault) JOIN blocks b ON b.block >= a.block AND b.block >= v.created
  WHERE a.s IS NOT NULL GROUP BY ALL
  HAVING arg_max(a.act, a.block * 10000000 + a.log_index * 10 + a.sub)
),
series AS (
  SELECT *, strategy AS contract, '' AS arg FROM active
  JOIN (SELECT DISTINCT contract AS strategy, field FROM st WHERE arg = '') USING (strategy)
  UNION ALL BY NAME
  SELECT *, vault AS contract, strategy AS arg, 'debtRatio' AS field FROM active
),
r AS (
  SELECT s.*, st.value, st.block AS read_at FROM series s
  ASOF JOIN st ON st.contract = s.contract AND st.field = s.field AND st.arg = s.arg AND s.block >= st.block
)
SELECT vault, strategy, block, field AS param,
       CASE WHEN field IN ('totalDebt', 'estimatedTotalAssets') THEN coalesce(value::DOUBLE / unit, 0) ELSE value::DOUBLE END AS value
FROM r WHERE value IS NOT NULL OR field IN ('totalDebt', 'estimatedTotalAssets')
