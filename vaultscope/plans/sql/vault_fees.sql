WITH {state},
d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, max(block) AS block FROM blocks GROUP BY 1
),
days AS (SELECT block FROM d WHERE date < (SELECT max(date) FROM d)),
v2 AS (SELECT lower(trim(vault)) AS vault, created FROM vaults WHERE product = 'v2'),
act AS (SELECT v2.vault, days.block FROM v2 JOIN days ON v2.created <= days.block),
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
pairs AS (SELECT vault, s, min(block) AS first_block FROM a WHERE s IS NOT NULL GROUP BY vault, s),
state_at AS (
  SELECT act.vault, act.block, p.s, p.first_block,
         (SELECT a.act FROM a WHERE a.vault = act.vault AND a.s = p.s AND a.block <= act.block
          ORDER BY a.block DESC, a.log_index DESC, a.sub DESC LIMIT 1) AS active
  FROM act JOIN pairs p ON p.vault = act.vault AND p.first_block <= act.block
),
firsts AS (
  SELECT vault, block, s AS first_strategy FROM (
    SELECT *, row_number() OVER (PARTITION BY vault, block ORDER BY first_block, s) AS rn FROM state_at WHERE active
  ) WHERE rn = 1
),
r AS (
  SELECT act.vault, act.block,
    (SELECT value FROM st WHERE contract = act.vault AND field = 'performanceFee' AND arg = '' AND st.block <= act.block
       ORDER BY st.block DESC LIMIT 1) AS pf,
    (SELECT value FROM st WHERE contract = act.vault AND field = 'managementFee' AND arg = '' AND st.block <= act.block
       ORDER BY st.block DESC LIMIT 1) AS mf,
    (SELECT value FROM st WHERE contract = f.first_strategy AND field = 'keepCRV' AND arg = ''
       AND st.block <= act.block ORDER BY st.block DESC LIMIT 1) AS k
  FROM act LEFT JOIN firsts f ON f.vault = act.vault AND f.block = act.block
)
SELECT vault, block, 2 * coalesce(pf::DOUBLE, 0) / 10000 AS performance, coalesce(mf::DOUBLE, 0) / 10000 AS management,
       coalesce(k::DOUBLE, 0) / 10000 AS keep
FROM r
