SELECT id_minore, classe, addr, entitlement, max_amount AS cap, cap - entitlement AS difference,
    CASE WHEN cap IS NULL THEN 'no_voucher' WHEN entitlement IS NULL THEN 'no_entitlement'
        WHEN difference > 0 THEN 'cap_too_high' ELSE 'cap_too_low' END AS finding
FROM students LEFT JOIN issued_vouchers USING (addr) WHERE max_amount IS DISTINCT FROM entitlement
