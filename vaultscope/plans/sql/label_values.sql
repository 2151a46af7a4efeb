SELECT DISTINCT map_extract(labels, 'vault')[1] AS value
FROM vault_metrics
WHERE metric = 'vault_param' AND map_extract(labels, 'vault')[1] IS NOT NULL AND map_extract(labels, 'vault')[1] <> ''
