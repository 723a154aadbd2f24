SELECT addr, sum(change)::BIGINT AS balance, count(DISTINCT id) AS payments,
    last(id ORDER BY round_time, seq, id) AS last_id, max(round_time) AS last_time
FROM legs SEMI JOIN issued_vouchers USING (addr) GROUP BY addr
