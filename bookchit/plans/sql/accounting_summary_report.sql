SELECT row_number() OVER (ORDER BY receiver NULLS FIRST, codice_scuola NULLS FIRST, classe NULLS FIRST, id,
        anno_scolastico NULLS FIRST) AS row_no,
    anno_scolastico, receiver AS codice_libraio, codice_scuola, classe,
    amount AS importo_transazione, id AS numero_transazione
FROM redemptions WHERE day >= '2024-09-09' AND day < '2024-10-08'
