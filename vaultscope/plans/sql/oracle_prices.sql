WITH {state},
ans AS (SELECT contract, block, value FROM st WHERE field = 'latestAnswer' AND arg = ''),
probes AS (SELECT lower(trim(t.token)) AS token, lower(trim(t.feed)) AS feed, b.block FROM tokens t, blocks b WHERE t.feed IS NOT NULL)
SELECT p.token, p.block, CAST(a.value AS DOUBLE) / 1e8 AS price
FROM probes p ASOF LEFT JOIN ans a ON a.contract = p.feed AND p.block >= a.block
