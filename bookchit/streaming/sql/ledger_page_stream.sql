SELECT id, sender, tx_type, round_time, seq, fee, amount, receiver FROM found_txns
