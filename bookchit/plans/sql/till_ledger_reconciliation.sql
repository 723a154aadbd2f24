WITH matched AS (
    SELECT request_id, count(id) AS candidates, first(id ORDER BY round_time, seq, id) AS txn_id,
        min(round_time - floor(epoch(entered_at))::BIGINT) AS delay_seconds
    FROM entries e LEFT JOIN payments p ON sender = addr AND receiver = shop AND p.amount = e.amount
        AND round_time - floor(epoch(entered_at)) BETWEEN 0 AND 60
    WHERE addr IS NOT NULL AND validity = 'valid' GROUP BY request_id
)
SELECT *, CASE WHEN candidates = 0 THEN 'unconfirmed'
    WHEN count(*) OVER (PARTITION BY txn_id) > 1 THEN 'contested' ELSE 'confirmed' END AS status
FROM matched
