SELECT scan_id, seq, payload, shop, seen_at, count(*) OVER scan AS n_codes,
    count(DISTINCT payload) OVER scan AS n_distinct, payload = arg_min(payload, seq) OVER scan AS same_as_first
FROM (SELECT DISTINCT * FROM voucher_scans WHERE payload <> '')
WINDOW scan AS (PARTITION BY scan_id) QUALIFY seq = max(seq) OVER scan
