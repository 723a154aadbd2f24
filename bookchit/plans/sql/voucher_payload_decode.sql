SELECT DISTINCT scan_id, seq, addr IS NOT NULL AS well_formed, addr, dummy_amount AS amount, fee,
    lower(hex(program)) AS program_hex, lower(hex(sig)) AS sig_hex, lower(hex(sigkey)) AS sigkey_hex
FROM voucher_scans LEFT JOIN well_formed_payloads USING (payload)
