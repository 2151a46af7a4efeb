WITH tx AS (SELECT tx_hash, lower(trim(selector)) AS selector, function_name FROM chain_txs),
counts AS (
  SELECT selector, function_name, count(*) AS n FROM tx
  WHERE selector IS NOT NULL AND function_name IS NOT NULL AND function_name <> '' GROUP BY ALL
),
best AS (
  SELECT selector, function_name AS known FROM (
    SELECT *, row_number() OVER (PARTITION BY selector ORDER BY n DESC, function_name) AS rn FROM counts
  ) WHERE rn = 1
)
SELECT t.tx_hash, t.selector, CASE WHEN t.selector IS NULL THEN '' ELSE b.known END AS function_name
FROM tx t LEFT JOIN best b USING (selector) WHERE t.function_name IS NULL
