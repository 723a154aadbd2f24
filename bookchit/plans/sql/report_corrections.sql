WITH current_roster AS (
    SELECT id_minore, anno_scolastico, classe, codice_scuola FROM winning_updates
    UNION ALL
    SELECT id_minore, anno_scolastico, classe, codice_scuola FROM students ANTI JOIN winning_updates USING (id_minore)
), both_reports AS (
    SELECT id, id_minore, anno_scolastico, codice_scuola, classe, receiver, amount, round_time, false AS corrected
    FROM redemptions
    UNION ALL
    SELECT id, id_minore, anno_scolastico, codice_scuola, classe, receiver, amount, round_time, true
    FROM merged_txns JOIN shops s ON s.addr IN (sender, receiver) JOIN accounts a ON a.addr = sender
    JOIN current_roster USING (id_minore)
    WHERE tx_type = 'pay' AND sender <> 'COUNCIL'
), postings AS (
    SELECT id AS numero_transazione, id_minore, anno_scolastico, codice_scuola, classe, receiver AS codice_libraio,
        amount AS importo_transazione,
        count(*) FILTER (NOT corrected) AS n_delivered, count(*) FILTER (corrected) AS n_corrected
    FROM both_reports WHERE round_time >= epoch(DATE '2024-09-01') AND round_time < epoch(DATE '2024-11-01') GROUP BY ALL
)
SELECT *, coalesce(importo_transazione, 0) * (n_corrected - n_delivered) AS amount_change,
    CASE WHEN numero_transazione NOT IN (SELECT id FROM txns) THEN 'late_payment'
        WHEN id_minore NOT IN (SELECT id_minore FROM students) THEN 'new_student' ELSE 'roster_change' END AS reason
FROM postings WHERE n_delivered <> n_corrected
