-- The rows of unused_voucher_prediction, without the learned score.
SELECT addr, addr[1] BETWEEN 'A' AND 'H' AS held_out, count(id) = 0 AS unused
FROM issued_vouchers LEFT JOIN purchases ON sender = addr
GROUP BY addr HAVING count(*) FILTER (day < '2024-09-01') = 0
