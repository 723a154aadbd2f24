SELECT id, shop, amount, round_time, o.id_minore, coalesce(u.anno_scolastico, o.anno_scolastico) AS anno_scolastico,
    coalesce(u.classe, o.classe) AS classe, coalesce(u.codice_scuola, o.codice_scuola) AS codice_scuola, file_id
FROM purchases JOIN owners o ON addr = sender
LEFT JOIN upload_lines u ON accepted AND u.id_minore = o.id_minore AND received_at <= ts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1
