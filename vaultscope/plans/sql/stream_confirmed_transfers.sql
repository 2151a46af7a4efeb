WITH {clean_transfers}
SELECT block, log_index, tx_hash, token, sender, receiver, value FROM clean
WHERE block <= (SELECT max(block) FROM blocks) - 12
