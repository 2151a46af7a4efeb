WITH ev AS (
  SELECT DISTINCT block, log_index, lower(trim(registry)) AS registry, event, lower(trim(vault)) AS vault,
         lower(trim(token)) AS token, api_version
  FROM registry_events WHERE event IN ('NewVault', 'NewExperimentalVault') AND vault IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vault ORDER BY block DESC, log_index DESC) AS rn FROM ev)
  WHERE rn = 1
),
flags AS (
  SELECT vault, min(block) AS first_block, bool_or(event = 'NewVault') AS endorsed,
         max(CASE WHEN event = 'NewVault' THEN block * 1000000 + log_index END) AS last_new,
         max(CASE WHEN event = 'NewExperimentalVault' THEN block * 1000000 + log_index END) AS last_exp
  FROM ev GROUP BY vault
),
sym AS (SELECT lower(trim(token)) AS token, symbol FROM tokens),
j AS (
  SELECT l.vault, l.registry, l.token, l.api_version, f.endorsed,
         (f.last_exp IS NOT NULL AND (f.last_new IS NULL OR f.last_exp > f.last_new)) AS experimental,
         s.symbol, f.first_block
  FROM latest l JOIN flags f USING (vault) LEFT JOIN sym s ON s.token = l.vault
)
SELECT vault, registry, token, api_version, endorsed, experimental,
       CASE WHEN symbol IS NULL THEN NULL
            WHEN experimental THEN symbol || ' ' || api_version || ' ' || substr(vault, 1, 8)
            ELSE symbol || ' ' || api_version END AS name,
       first_block
FROM j
