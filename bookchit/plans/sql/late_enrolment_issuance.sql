SELECT id_minore, free.addr, classe, entitlement, entitlement + 110000 AS funding_amount,
    CASE WHEN id_minore IN (SELECT id_minore FROM accounts) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT *, row_number() OVER (ORDER BY first_line) AS n FROM students WHERE addr IS NULL)
JOIN (SELECT addr, row_number() OVER (ORDER BY ordinal) AS n
    FROM address_pool ANTI JOIN student_accounts USING (addr)) AS free USING (n)
