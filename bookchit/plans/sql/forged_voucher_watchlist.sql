SELECT e.addr, CASE WHEN v.addr IS NULL THEN 'never_issued' ELSE 'altered' END AS finding, count(*) AS entries,
    count(DISTINCT shop) AS n_shops, count(DISTINCT (e.program, e.sig, e.sigkey)) AS variants,
    min(entered_at) AS first_seen, max(entered_at) AS last_seen
FROM entries e LEFT JOIN issued_vouchers v ON v.addr = e.addr
WHERE e.addr IS NOT NULL AND (v.addr IS NULL OR e.program <> v.program OR e.sig <> v.sig OR e.sigkey <> v.sigkey)
GROUP BY 1, 2
