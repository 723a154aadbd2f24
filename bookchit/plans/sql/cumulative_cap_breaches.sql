SELECT addr, max_amount AS cap, count(*) AS purchases, sum(amount)::BIGINT AS spent, spent - cap AS excess,
    arg_min(id, place) FILTER (so_far > max_amount) AS breach_id,
    min(round_time) FILTER (so_far > max_amount) AS breach_time, min(place) FILTER (so_far > max_amount) AS breach_no
FROM (SELECT *, sum(amount) OVER voucher AS so_far, row_number() OVER voucher AS place FROM purchases
    WINDOW voucher AS (PARTITION BY sender ORDER BY round_time, seq, id))
JOIN issued_vouchers ON addr = sender GROUP BY 1, 2 HAVING spent > cap
