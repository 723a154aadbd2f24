SELECT id_minore, student_no, classe, addr, entitlement,
    CASE WHEN entitlement IS NOT NULL THEN (SELECT list(addr ORDER BY line_no)[1] FROM shops) END AS receiver1,
    CASE WHEN entitlement IS NOT NULL THEN (SELECT list(addr ORDER BY line_no)[2] FROM shops) END AS receiver2,
    CASE WHEN entitlement IS NOT NULL THEN 10000::BIGINT END AS max_fee,
    entitlement + 110000 AS funding_amount
FROM assigned
