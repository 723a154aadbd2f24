WITH due AS (
    SELECT addr, 'funding' AS kind, max_amount + 110000 AS due FROM issued_vouchers
    UNION ALL
    SELECT addr, 'reserve', 110000 FROM shops ANTI JOIN issued_vouchers USING (addr)
), owed AS (
    SELECT addr, kind,
        (due - (SELECT coalesce(sum(amount), 0) FROM payments WHERE sender = 'MASTER' AND receiver = addr))::BIGINT AS rest
    FROM due
)
SELECT addr AS receiver, row_number() OVER queue AS transfer_no, kind, rest AS amount, 1000::BIGINT AS fee,
    (sum(rest + 1000) OVER queue)::BIGINT AS running_cost,
    running_cost <= coalesce((SELECT balance FROM balances WHERE balances.addr = 'MASTER'), 0) AS covered
FROM owed WHERE rest > 0 WINDOW queue AS (ORDER BY kind = 'funding', addr)
