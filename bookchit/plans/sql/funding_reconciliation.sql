WITH funded AS (
    SELECT receiver AS addr, count(*) AS n, sum(amount)::BIGINT AS total FROM payments WHERE sender = 'MASTER' GROUP BY ALL
)
SELECT addr, max_amount + 110000 AS planned, coalesce(n, 0) AS transfers, coalesce(total, 0) AS received,
    received - coalesce(planned, 0) AS difference,
    CASE WHEN planned IS NULL THEN 'unplanned' WHEN transfers = 0 THEN 'missing'
        WHEN difference < 0 THEN 'short' WHEN difference > 0 THEN 'over' ELSE 'exact' END AS status
FROM issued_vouchers FULL JOIN funded USING (addr)
WHERE max_amount IS NOT NULL OR (addr <> 'COUNCIL' AND addr NOT IN (SELECT addr FROM shops))
