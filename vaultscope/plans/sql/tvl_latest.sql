WITH {state},
{prices},
{snapshots}
SELECT snapshot, CAST(timezone('UTC', snapshot) AS DATE) AS date, sum(assets) AS total FROM snapshots
WHERE snapshot = (SELECT max(snapshot) FROM snapshots) GROUP BY snapshot
