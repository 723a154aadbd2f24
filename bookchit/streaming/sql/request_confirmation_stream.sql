SELECT request_id, count(id) > 0 AS confirmed, first(id ORDER BY round_time, seq, id) AS txn_id,
    min(round_time - floor(epoch(submitted_at))::BIGINT) AS delay_seconds
FROM requests r LEFT JOIN payments p
    ON p.sender = r.sender AND p.receiver = r.receiver AND p.amount = r.amount AND p.fee = r.fee
    AND round_time - floor(epoch(submitted_at)) BETWEEN 0 AND 20
WHERE r.tx_type = 'pay' GROUP BY request_id
