WITH {clean_transfers}
SELECT * FROM clean
