WITH planned AS (
    SELECT entitlement + 110000 AS amount FROM students WHERE entitlement IS NOT NULL UNION ALL SELECT 110000 FROM shops
)
SELECT *, greatest(required - master_balance, 0) AS shortfall, required <= master_balance AS sufficient FROM (
    SELECT count(*) AS students, count(entitlement) AS entitled,
        (SELECT count(*) FROM address_pool) - count(*) AS spare_addresses,
        (SELECT count(*) FROM planned) AS transfers,
        (SELECT coalesce(sum(amount + 1000), 0)::BIGINT FROM planned) AS required,
        coalesce((SELECT balance FROM balances WHERE balances.addr = 'MASTER'), 0) AS master_balance
    FROM students)
