SELECT request_id, amount, validity AS verdict FROM entries
