WITH after AS (
    SELECT DISTINCT id, addr, (sum(change) OVER (PARTITION BY addr ORDER BY round_time, seq, id))::BIGINT AS balance
    FROM legs
)
SELECT p.id, round_time, sender, receiver, amount, s.balance AS sender_balance, r.balance AS receiver_balance
FROM payments p JOIN after s ON s.id = p.id AND s.addr = sender JOIN after r ON r.id = p.id AND r.addr = receiver
