WITH refunds AS (
    SELECT *, (sum(amount) OVER (PARTITION BY sender, receiver ORDER BY round_time, seq, id))::BIGINT AS refunded
    FROM payments WHERE amount > 0 AND sender <> receiver
        AND sender IN (SELECT addr FROM shops) AND receiver IN (SELECT addr FROM issued_vouchers)
)
SELECT r.id, r.sender AS shop, r.receiver AS addr, r.round_time, r.amount,
    last(p.id ORDER BY p.round_time, p.seq, p.id) AS purchase_id, coalesce(sum(p.amount), 0)::BIGINT AS bought, refunded,
    CASE WHEN purchase_id IS NULL THEN 'no_purchase' WHEN refunded > bought THEN 'excess' ELSE 'covered' END AS status
FROM refunds r LEFT JOIN purchases p
    ON p.sender = r.receiver AND p.shop = r.sender AND (p.round_time, p.seq, p.id) < (r.round_time, r.seq, r.id)
GROUP BY r.id, r.sender, r.receiver, r.round_time, r.amount, refunded
