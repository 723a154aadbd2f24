WITH RECURSIVE sources AS (
    SELECT addr FROM issued_vouchers WHERE fraud_label = 1
), paths(addr, hops, reached_at) AS (
    SELECT receiver, 1, round_time FROM private_payments WHERE sender IN (FROM sources)
    UNION
    SELECT receiver, hops + 1, round_time FROM paths JOIN private_payments ON sender = addr AND round_time > reached_at
)
SELECT addr, min(hops) AS hops, min(reached_at) AS reached_at FROM paths ANTI JOIN sources USING (addr) GROUP BY addr
