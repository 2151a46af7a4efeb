WITH head AS (SELECT max(block) AS h FROM blocks),
probes AS (
  SELECT unnest(generate_series(date_trunc('hour', timezone('UTC', min(ts)) + INTERVAL 3599999999 MICROSECOND), timezone('UTC', max(ts)),
                                INTERVAL 1 HOUR)) AS probe FROM blocks
),
firsts AS (
  SELECT p.probe, min(b.block) AS block FROM probes p
  JOIN blocks b ON timezone('UTC', b.ts) > p.probe
  AND timezone('UTC', b.ts) = (SELECT min(timezone('UTC', b2.ts)) FROM blocks b2 WHERE timezone('UTC', b2.ts) > p.probe)
  GROUP BY p.probe
)
SELECT p.probe, CASE WHEN f.block = head.h THEN NULL ELSE f.block END AS block,
       CASE WHEN f.block = head.h THEN NULL ELSE timezone('UTC', b.ts) END AS ts
FROM probes p CROSS JOIN head LEFT JOIN firsts f ON f.probe = p.probe LEFT JOIN blocks b ON b.block = f.block
