WITH all_loops AS (
    SELECT p.id, p.sender, p.shop, p.amount, payout.receiver AS go_between, back.amount AS back_amount,
        row_number() OVER (PARTITION BY p.id, back.id) AS use_no
    FROM purchases p
    JOIN payments payout ON payout.sender = p.shop AND payout.round_time > p.round_time
    JOIN payments back ON back.sender = payout.receiver AND back.receiver = p.sender
        AND back.round_time > payout.round_time AND back.round_time <= p.round_time + 604800
    WHERE payout.receiver <> p.sender AND payout.receiver NOT IN (FROM official)
)
SELECT id, sender, shop, amount, count(*) AS loops, count(DISTINCT go_between) AS go_betweens,
    (sum(back_amount) FILTER (use_no = 1))::BIGINT AS returned
FROM all_loops GROUP BY id, sender, shop, amount
