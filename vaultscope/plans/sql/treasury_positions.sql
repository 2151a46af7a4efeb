WITH {state},
{clean_transfers},
d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, max(block) AS block FROM blocks GROUP BY 1
),
days AS (SELECT date, block FROM d WHERE date < (SELECT max(date) FROM d)),
gauges AS (SELECT DISTINCT contract FROM st WHERE field = 'working_supply'),
pos AS (
  SELECT contract, arg, min(block) AS first_block FROM st WHERE field = 'balanceOf' GROUP BY contract, arg
),
holdings AS (
  SELECT days.date, days.block, pos.arg AS holder, pos.contract AS platform,
         CASE WHEN pos.contract IN (SELECT contract FROM gauges) THEN 'staking' ELSE 'escrow' END AS kind,
         (SELECT value FROM st WHERE st.contract = pos.contract AND st.field = 'balanceOf' AND st.arg = pos.arg
            AND st.block <= days.block ORDER BY st.block DESC LIMIT 1) AS amount
  FROM pos JOIN days ON days.block >= pos.first_block
),
treasuries AS (SELECT DISTINCT lower(trim(rewards)) AS holder FROM vaults WHERE rewards IS NOT NULL),
legs AS (
  SELECT sender AS holder, token, block, -CAST(value AS HUGEINT) AS delta FROM clean
  UNION ALL
  SELECT receiver AS holder, token, block, CAST(value AS HUGEINT) AS delta FROM clean
),
mine AS (SELECT * FROM legs WHERE holder IN (SELECT holder FROM treasuries)),
wallet_pos AS (SELECT holder, token, min(block) AS first_block FROM mine GROUP BY holder, token),
wallet AS (
  SELECT days.date, days.block, w.holder, w.token AS platform, 'wallet' AS kind,
         CAST((SELECT sum(m.delta) FROM mine m WHERE m.holder = w.holder AND m.token = w.token
                 AND m.block <= days.block) AS DECIMAL(38,0)) AS amount
  FROM wallet_pos w JOIN days ON days.block >= w.first_block
)
SELECT * FROM holdings
UNION ALL
SELECT * FROM wallet
