SELECT scan_id, w.addr,
    CASE WHEN w.addr IS NULL THEN 'malformed' WHEN v.addr IS NULL THEN 'unknown'
        WHEN w.program = v.program AND w.sig = v.sig AND w.sigkey = v.sigkey THEN 'match' ELSE 'mismatch' END AS status,
    w.program = v.program AS same_program, w.sig = v.sig AS same_sig, w.sigkey = v.sigkey AS same_sigkey
FROM (SELECT scan_id, arg_min(payload, seq) AS payload FROM voucher_scans WHERE payload <> '' GROUP BY scan_id)
LEFT JOIN well_formed_payloads w USING (payload) LEFT JOIN issued_vouchers v ON v.addr = w.addr
