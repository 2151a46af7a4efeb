WITH RECURSIVE tk AS (SELECT lower(trim(token)) AS token, lower(trim(underlying)) AS underlying FROM tokens),
walk(root, dependent, depth) AS (
  SELECT token, token, 0 FROM tk
  UNION ALL
  SELECT t.underlying, w.dependent, w.depth + 1 FROM walk w JOIN tk t ON t.token = w.root
  WHERE t.underlying IS NOT NULL AND w.depth < 4
)
SELECT root, dependent, CAST(min(depth) AS INTEGER) AS depth FROM walk
WHERE root IN (SELECT token FROM tk) GROUP BY root, dependent
