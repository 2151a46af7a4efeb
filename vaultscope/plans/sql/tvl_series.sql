WITH {state},
{prices},
{snapshots}
SELECT snapshot, sum(assets) AS total FROM snapshots
WHERE hour(timezone('UTC', snapshot)) % 24 = 0 GROUP BY snapshot
