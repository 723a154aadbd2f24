SELECT id_minore, codice_scuola, classe, addr, max_amount AS cap, count(id) AS purchases,
    coalesce(sum(amount), 0)::BIGINT AS spent, cap - spent AS remaining, max(round_time) AS last_time,
    CASE WHEN addr IS NULL THEN 'no_account' WHEN cap IS NULL THEN 'no_voucher' WHEN count(id) = 0 THEN 'unused'
        WHEN remaining > 0 THEN 'partial' WHEN remaining = 0 THEN 'full' ELSE 'over' END AS status
FROM students LEFT JOIN issued_vouchers USING (addr) LEFT JOIN purchases ON sender = addr
GROUP BY 1, 2, 3, 4, 5
