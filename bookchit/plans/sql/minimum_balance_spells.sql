WITH steps AS (
    SELECT addr, id, round_time, sum(sum(change)) OVER in_order AS balance, row_number() OVER in_order AS place,
        lead(round_time) OVER in_order AS next_time
    FROM legs WHERE addr IN (SELECT addr FROM issued_vouchers UNION SELECT addr FROM shops)
    GROUP BY addr, round_time, seq, id WINDOW in_order AS (PARTITION BY addr ORDER BY round_time, seq, id)
), low AS (
    SELECT *, place - row_number() OVER (PARTITION BY addr ORDER BY place) AS spell FROM steps WHERE balance < 100000
)
SELECT addr, first(id ORDER BY place) AS start_id, min(round_time) AS start_time,
    last(next_time ORDER BY place) AS end_time, count(*) AS payments, min(balance)::BIGINT AS lowest
FROM low GROUP BY addr, spell
