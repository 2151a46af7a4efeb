WITH e AS (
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
life AS (
  SELECT vault, s AS strategy, arg_max(act, block * 10000000 + log_index * 10 + sub) AS active
  FROM a WHERE s IS NOT NULL GROUP BY vault, s
),
h AS (
  SELECT DISTINCT ON (block, log_index) block, log_index, lower(trim(vault)) AS vault, lower(trim(strategy)) AS strategy
  FROM harvest_reports
)
SELECT h.vault, list(h.block ORDER BY h.block) AS harvest_blocks, CAST(count(*) AS INTEGER) AS harvest_count,
       max(h.block) AS last_harvest, list(h.block ORDER BY h.block)[3] AS inception_block
FROM h JOIN life l ON l.vault = h.vault AND l.strategy = h.strategy AND l.active
GROUP BY h.vault
