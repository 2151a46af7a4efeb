WITH s AS (
  -- NaN payloads vary, so NaN is recognised by its text form.
  SELECT DISTINCT metric, labels, ts, value FROM vault_metrics
  WHERE metric = 'vault_param' AND coalesce(map_extract(labels, 'param')[1], '') = 'apy.net_apy'
),
n AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
                                                         lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}'
           AS series, ts, value
  FROM s
),
r AS (
  SELECT series, arg_max(value, ts) AS last,
         arg_max(value, ts) FILTER (WHERE lower(value::VARCHAR) NOT LIKE '%nan%') AS last_valid,
         max(value) FILTER (WHERE lower(value::VARCHAR) NOT LIKE '%nan%') AS max
  FROM n GROUP BY series
)
SELECT series, last, last_valid, max,
       CASE WHEN last = 1 THEN 'Up' WHEN last = 0 THEN 'Down' END AS state
FROM r
