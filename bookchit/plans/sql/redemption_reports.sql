SELECT anno_scolastico, id_minore, classe, codice_scuola,
    id AS numero_transazione, ctime AS data_transazione, amount AS importo_transazione
FROM redemptions WHERE day >= '2024-09-01' AND day < '2024-11-01'
