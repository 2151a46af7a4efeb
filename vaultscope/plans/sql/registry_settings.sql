WITH ev AS (SELECT DISTINCT * FROM registry_events),
rows_ AS (
  SELECT 'governance' AS kind, '' AS key, lower(trim(governance)) AS value, block, log_index FROM ev WHERE event = 'NewGovernance'
  UNION ALL
  SELECT 'release', api_version, lower(trim(template)), block, log_index FROM ev WHERE event = 'NewRelease' AND api_version IS NOT NULL
  UNION ALL
  SELECT 'tag', lower(trim(vault)), tag, block, log_index FROM ev WHERE event = 'VaultTagged' AND vault IS NOT NULL
)
SELECT kind, key, value, block FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, key ORDER BY block DESC, log_index DESC) AS rn FROM rows_
) WHERE rn = 1
