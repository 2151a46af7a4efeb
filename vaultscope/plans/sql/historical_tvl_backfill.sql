WITH {state},
{prices},
{snapshots}
SELECT * FROM snapshots
