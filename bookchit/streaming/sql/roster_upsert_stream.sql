SELECT id_minore, anno_scolastico, classe, codice_scuola, file_id, entitlement
FROM winning_updates LEFT JOIN prices USING (classe)
