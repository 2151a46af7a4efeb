WITH {state},
{prices},
{snapshots}
SELECT snapshot, product, vault, name, assets FROM snapshots
WHERE hour(timezone('UTC', snapshot)) % 24 = 0 AND assets > 0
