WITH {clean_transfers},
h AS (
  SELECT DISTINCT ON (block, log_index) block, log_index, lower(tx_hash) AS tx_hash, lower(trim(vault)) AS vault,
         lower(trim(strategy)) AS strategy
  FROM harvest_reports
),
hp AS (
  SELECT *, coalesce(lag(log_index) OVER (PARTITION BY block, tx_hash, vault ORDER BY log_index), -1) AS prev_li
  FROM h
),
v AS (SELECT lower(trim(vault)) AS vault, lower(trim(rewards)) AS rewards FROM vaults),
t AS (SELECT block, log_index, lower(tx_hash) AS tx_hash, token, sender, receiver, value FROM clean),
w AS (
  SELECT hp.block, hp.log_index AS hli, hp.vault, hp.strategy, t.log_index, t.sender, t.receiver, t.value
  FROM hp JOIN t ON t.block = hp.block AND t.tx_hash = hp.tx_hash AND t.token = hp.vault
   AND t.log_index > hp.prev_li AND t.log_index < hp.log_index
),
m AS (
  SELECT block, hli,
         max(log_index) FILTER (WHERE sender = '0x0000000000000000000000000000000000000000' AND receiver = vault) AS mli
  FROM w GROUP BY block, hli
),
legs AS (
  SELECT w.*, v.rewards FROM w JOIN m USING (block, hli) LEFT JOIN v USING (vault)
  WHERE m.mli IS NOT NULL AND w.sender = w.vault
),
agg AS (
  SELECT block, hli,
         sum(value) FILTER (WHERE receiver = rewards) AS gov, count(*) FILTER (WHERE receiver = rewards) AS ng,
         sum(value) FILTER (WHERE receiver = strategy) AS str, count(*) FILTER (WHERE receiver = strategy) AS ns
  FROM legs GROUP BY block, hli
)
SELECT hp.block, hp.log_index, hp.vault,
       CAST(CASE WHEN m.mli IS NULL THEN 0 ELSE coalesce(agg.gov, 0) END AS DECIMAL(38, 0)) AS governance_shares,
       CAST(CASE WHEN m.mli IS NULL THEN 0 ELSE coalesce(agg.str, 0) END AS DECIMAL(38, 0)) AS strategist_shares,
       CASE WHEN m.mli IS NULL THEN 'none' WHEN agg.ng > 1 OR agg.ns > 1 THEN 'multiple' ELSE 'ok' END AS status
FROM hp LEFT JOIN m ON m.block = hp.block AND m.hli = hp.log_index
LEFT JOIN agg ON agg.block = hp.block AND agg.hli = hp.log_index
