SELECT shop, roster_line, anno_scolastico, id_minore, classe, codice_scuola,
    id AS numero_transazione, ctime AS data_transazione, amount AS importo_transazione
FROM redemptions
