WITH receipts AS (
    SELECT *, sum(amount) OVER (PARTITION BY receiver ORDER BY round_time, seq, id) AS upto
    FROM payments WHERE amount > 0 AND sender <> 'MASTER' AND receiver IN (SELECT addr FROM shops)
), cash_outs AS (
    SELECT *, sum(amount) OVER (PARTITION BY sender ORDER BY round_time, seq, id) AS upto
    FROM payments WHERE amount > 0 AND receiver = 'MASTER'
), redeemed AS (
    SELECT r.receiver AS shop, r.id AS receipt_id, c.id AS cash_out_id,
        (least(r.upto, c.upto) - greatest(r.upto - r.amount, c.upto - c.amount))::BIGINT AS amount,
        c.round_time - r.round_time AS wait_seconds
    FROM receipts r JOIN cash_outs c ON c.sender = r.receiver AND r.upto - r.amount < c.upto AND c.upto - c.amount < r.upto
)
SELECT * FROM redeemed
UNION ALL
SELECT receiver, id, NULL, (r.amount - coalesce(sum(redeemed.amount), 0))::BIGINT AS rest, NULL
FROM receipts r LEFT JOIN redeemed ON receipt_id = id GROUP BY receiver, id, r.amount HAVING rest > 0
