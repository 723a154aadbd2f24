SELECT * FROM merged_txns
