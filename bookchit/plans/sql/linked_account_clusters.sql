WITH RECURSIVE links AS (
    SELECT sender AS a, receiver AS b FROM private_payments UNION SELECT receiver, sender FROM private_payments
), reach(start, addr) AS (
    SELECT a, b FROM links WHERE a <> b
    UNION
    SELECT start, b FROM reach JOIN links ON a = addr
)
SELECT start AS addr, min(reach.addr) AS cluster_id, count(*) AS cluster_size, count(max_amount) AS vouchers,
    count(*) FILTER (fraud_label = 1) AS known_frauds
FROM reach LEFT JOIN issued_vouchers USING (addr) GROUP BY start
