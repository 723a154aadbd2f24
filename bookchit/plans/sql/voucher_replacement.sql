WITH remaining AS (
    FROM shops WHERE line_no > (SELECT min(line_no) FROM shops)
), due AS (
    SELECT v.addr AS old_addr, receivers, students, (max_amount - coalesce((
        SELECT sum(amount) FROM payments p WHERE p.sender = v.addr AND amount > 1000
            AND (list_contains(receivers, p.receiver) OR p.receiver IN (SELECT addr FROM shops))), 0)) AS cap
    FROM issued_vouchers v JOIN (SELECT addr, count(*) AS students FROM accounts GROUP BY addr) USING (addr)
    WHERE addr IN (SELECT voucher FROM (SELECT addr AS voucher, unnest(receivers) AS addr FROM issued_vouchers)
        ANTI JOIN remaining USING (addr) WHERE addr IS NOT NULL)
), free AS (
    SELECT addr AS new_addr, row_number() OVER (ORDER BY ordinal) AS turn
    FROM address_pool ANTI JOIN student_accounts USING (addr) ANTI JOIN issued_vouchers USING (addr)
), chosen AS (
    SELECT old_addr, list(addr ORDER BY list_position(receivers, addr) NULLS LAST, line_no) AS shops
    FROM due, remaining GROUP BY old_addr
)
SELECT old_addr, new_addr, students, cap::BIGINT AS cap, shops[1] AS receiver1, shops[2] AS receiver2,
    cap::BIGINT + 110000 AS funding_amount
FROM (SELECT *, row_number() OVER (ORDER BY old_addr) AS turn FROM due WHERE cap > 0)
JOIN free USING (turn) LEFT JOIN chosen USING (old_addr)
