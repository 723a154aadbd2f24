SELECT id_minore, u.anno_scolastico, u.classe, u.codice_scuola, file_id,
    CASE WHEN first_line IS NULL THEN 'inserted'
        WHEN u.anno_scolastico = s.anno_scolastico AND u.classe = s.classe AND u.codice_scuola = s.codice_scuola
        THEN 'unchanged' ELSE 'updated' END AS outcome
FROM winning_updates u LEFT JOIN students s USING (id_minore)
UNION ALL
SELECT id_minore, anno_scolastico, classe, codice_scuola, NULL, 'unchanged'
FROM students ANTI JOIN winning_updates USING (id_minore)
