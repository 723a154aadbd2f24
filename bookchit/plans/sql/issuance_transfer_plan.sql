SELECT 'funding' AS kind, addr AS receiver, id_minore, 'MASTER' AS sender, entitlement + 110000 AS amount,
    1000::BIGINT AS fee, 'Initial funding transfer' AS note
FROM assigned WHERE entitlement IS NOT NULL
UNION ALL
SELECT 'reserve', addr, NULL, 'MASTER', 110000, 1000, 'Depositing minimum balance requirement' FROM shops
