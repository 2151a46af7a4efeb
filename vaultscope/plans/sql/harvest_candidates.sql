WITH h AS (
  SELECT DISTINCT ON (block, log_index) block, log_index, lower(tx_hash) AS tx_hash, lower(trim(vault)) AS vault,
         lower(trim(strategy)) AS strategy
  FROM harvest_reports
),
tx AS (SELECT lower(tx_hash) AS tx_hash, tx_index, function_name FROM chain_txs),
v AS (SELECT lower(trim(vault)) AS vault, api_version FROM vaults)
SELECT h.block, h.log_index, h.tx_hash, tx.tx_index, h.vault, h.strategy, v.api_version, tx.function_name
FROM h LEFT JOIN tx USING (tx_hash) LEFT JOIN v USING (vault)
WHERE h.strategy <> '0x0000000000000000000000000000000000000000'
  AND coalesce(tx.function_name NOT IN ('withdraw', 'withdrawAll', 'withdrawETH', 'withdrawAllETH', 'ZapOut',
                                        'migrateAll'), true)
