WITH s AS (
  SELECT DISTINCT metric, labels, ts, value FROM vault_metrics
  WHERE metric = 'vault_param'
    AND coalesce(map_extract(labels, 'param')[1], '') = 'pricePerShare'
    AND coalesce(map_extract(labels, 'experimental')[1], '') <> 'true'
    AND regexp_full_match(coalesce(map_extract(labels, 'version')[1], ''), 'v[12]')
)
SELECT metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
                                                       lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}'
         AS series, metric, labels, ts, value
FROM s
