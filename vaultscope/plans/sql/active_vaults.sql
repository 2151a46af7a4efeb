SELECT lower(trim(v.vault)) AS vault, b.block, v.product FROM vaults v JOIN blocks b
  ON (v.product IN ('v2', 'special') AND v.created <= b.block) OR (v.product NOT IN ('v2', 'special') AND v.created < b.block)
