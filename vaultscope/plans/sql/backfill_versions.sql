WITH ev AS (
  SELECT lower(trim(vault)) AS vault, api_version, block, log_index FROM registry_events
  WHERE event IN ('NewVault', 'NewExperimentalVault') AND vault IS NOT NULL
),
latest AS (
  SELECT vault, api_version AS reg FROM (
    SELECT *, row_number() OVER (PARTITION BY vault ORDER BY block DESC, log_index DESC) AS rn FROM ev) WHERE rn = 1
)
SELECT lower(trim(v.vault)) AS vault,
  CASE WHEN v.api_version IS NOT NULL THEN v.api_version
       WHEN v.product = 'v2' AND l.vault IS NOT NULL THEN l.reg
       WHEN v.product = 'v2' THEN 'None' END AS api_version,
  CASE WHEN v.api_version IS NOT NULL THEN 'stored'
       WHEN v.product = 'v2' AND l.vault IS NOT NULL THEN 'registry'
       WHEN v.product = 'v2' THEN 'none' END AS source
FROM vaults v LEFT JOIN latest l ON l.vault = lower(trim(v.vault))
