SELECT codice_scuola, classe, count(*) AS students, entitlement,
    sum(entitlement)::BIGINT AS voucher_total, sum(entitlement + 110000)::BIGINT AS funding_total
FROM students GROUP BY codice_scuola, classe, entitlement
