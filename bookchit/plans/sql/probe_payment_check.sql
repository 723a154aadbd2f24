WITH probes AS (SELECT id_minore, addr, (SELECT arg_min(addr, line_no) FROM shops) AS shop FROM accounts)
SELECT id_minore AS stud_id, addr AS sender, shop AS receiver, 1000::BIGINT AS amount, 1000::BIGINT AS fee,
    'Test lsig transaction' AS note,
    CASE WHEN receivers IS NULL THEN 'no_policy' WHEN list_contains(receivers, shop) IS NOT TRUE THEN 'receiver'
        WHEN max_amount < 1000 THEN 'amount' WHEN max_fee < 1000 THEN 'fee'
        WHEN coalesce(balance, 0) < 2000 THEN 'overspend' ELSE 'approved' END AS verdict
FROM probes LEFT JOIN issued_vouchers USING (addr) LEFT JOIN balances USING (addr) WHERE addr IS NOT NULL
