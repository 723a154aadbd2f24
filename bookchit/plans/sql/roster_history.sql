WITH kept AS (
    SELECT *, (anno_scolastico, classe, codice_scuola) AS enrolment FROM upload_lines WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY id_minore, received_at ORDER BY file_id DESC, record_no DESC) = 1
), changes AS (
    SELECT * FROM kept
    QUALIFY enrolment IS DISTINCT FROM lag(enrolment) OVER (PARTITION BY id_minore ORDER BY received_at)
)
SELECT id_minore, (row_number() OVER student)::INTEGER AS version_no, anno_scolastico, classe, codice_scuola,
    received_at AS valid_from, lead(received_at) OVER student AS valid_to
FROM changes WINDOW student AS (PARTITION BY id_minore ORDER BY received_at)
