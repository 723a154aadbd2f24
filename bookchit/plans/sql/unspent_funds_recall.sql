SELECT addr AS sender, 'MASTER' AS receiver, balance, top_ups, balance - top_ups - 101000 AS amount, 1000::BIGINT AS fee
FROM (
    SELECT addr, balance, (
        SELECT coalesce(sum(amount), 0)::BIGINT FROM payments
        WHERE receiver = addr AND sender <> addr AND sender NOT IN (FROM official)) AS top_ups
    FROM issued_vouchers JOIN balances USING (addr))
WHERE balance - top_ups > 101000
