SELECT * FROM (
    SELECT id_minore, 'repeated_on_roster' AS problem, count(*) AS n FROM roster GROUP BY 1 HAVING n > 1
    UNION ALL
    SELECT id_minore, 'conflicting_roster', count(*) AS n
    FROM (SELECT DISTINCT id_minore, anno_scolastico, classe, codice_scuola FROM roster) GROUP BY 1 HAVING n > 1
    UNION ALL
    SELECT id_minore, 'no_account', 1 FROM students WHERE addr IS NULL
    UNION ALL
    SELECT id_minore, 'not_on_roster', 1 FROM accounts ANTI JOIN roster USING (id_minore)
    UNION ALL
    SELECT stud_id, 'changed_address', count(DISTINCT addr) AS n FROM student_accounts GROUP BY 1 HAVING n > 1
    UNION ALL
    SELECT id_minore, 'shared_address', count(addr) OVER (PARTITION BY addr) AS n FROM accounts QUALIFY n > 1
    UNION ALL
    SELECT id_minore, 'foreign_address', 1 FROM accounts SEMI JOIN official USING (addr)
) WHERE id_minore IS NOT NULL
