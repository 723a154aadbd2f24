-- The terms that the other SQL files build on, stated once over the input tables.
WITH txns AS (
    SELECT DISTINCT id, sender, tx_type, round_time, seq, fee, note,
        payment_transaction.amount AS amount, payment_transaction.receiver AS receiver,
        make_timestamp(round_time * 1000000) AS ts, ts::DATE AS day,
        strftime(ts, '%a %b ') || lpad(dayofmonth(ts)::VARCHAR, 2, ' ') || strftime(ts, ' %H:%M:%S %Y') AS ctime
    FROM ledger_txns
), payments AS (
    SELECT * FROM txns WHERE tx_type = 'pay' AND amount IS NOT NULL AND receiver IS NOT NULL
), purchases AS (
    SELECT *, receiver AS shop FROM payments
    WHERE amount > 1000 AND sender IN (SELECT addr FROM issued_vouchers) AND receiver IN (SELECT addr FROM shops)
), official AS (
    SELECT addr FROM shops UNION SELECT 'MASTER' UNION SELECT 'COUNCIL'
), private_payments AS (
    SELECT * FROM payments WHERE amount > 0 AND sender NOT IN (FROM official) AND receiver NOT IN (FROM official)
), legs AS (
    SELECT id, round_time, seq, ts, day, receiver AS addr, amount AS change, true AS incoming FROM payments
    UNION ALL
    SELECT id, round_time, seq, ts, day, sender, -amount - fee, false FROM payments
), balances AS (
    SELECT addr, sum(change)::BIGINT AS balance FROM legs GROUP BY addr
), shop_payments AS (
    SELECT s.addr AS shop, t.* FROM txns t JOIN shops s ON s.addr IN (t.sender, t.receiver)
    WHERE tx_type = 'pay' AND sender <> 'COUNCIL'
), money_parts AS (
    SELECT text, regexp_extract(text, '^ *([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$',
        ['sign', 'whole', 'fraction', 'exponent']) AS p
    FROM (SELECT importo AS text FROM tariffs UNION SELECT amount_text FROM till_entries)
), money AS (
    SELECT text, p.whole || p.fraction AS digits,
        greatest(0, least(length(p.whole) + 6 + coalesce(try_cast(p.exponent AS DOUBLE), 0), length(digits) + 30)) AS kept,
        try_cast(p.sign || '0' || rpad(digits, kept::INTEGER, '0') AS BIGINT) AS micro
    FROM money_parts WHERE digits <> ''
), prices AS (
    SELECT classe, micro AS entitlement FROM tariffs LEFT JOIN money ON importo = text
    QUALIFY line_no = max(line_no) OVER (PARTITION BY classe)
), accounts AS (
    SELECT stud_id AS id_minore, addr FROM student_accounts WHERE stud_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY stud_id)
), students AS (
    SELECT id_minore, anno_scolastico, classe, codice_scuola, entitlement, addr,
        min(line_no) OVER (PARTITION BY id_minore) AS first_line
    FROM roster LEFT JOIN prices USING (classe) LEFT JOIN accounts USING (id_minore)
    WHERE id_minore IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id_minore)
), owners AS (
    SELECT * FROM students QUALIFY id_minore = min(id_minore) OVER (PARTITION BY addr)
), assigned AS (
    FROM (SELECT * EXCLUDE (addr), row_number() OVER (ORDER BY first_line) AS student_no FROM students)
    JOIN (SELECT addr, row_number() OVER (ORDER BY ordinal) AS student_no FROM address_pool) USING (student_no)
), redemptions AS (
    SELECT p.*, r.line_no AS roster_line, r.anno_scolastico, r.id_minore, r.classe, r.codice_scuola
    FROM shop_payments p JOIN accounts a ON a.addr = p.sender JOIN roster r USING (id_minore)
), payload_documents AS (
    SELECT payload, string_split(payload, ',') AS field, '([\w-]{4})*([\w-]{2}==|[\w-]{3}=)?' AS base64url,
        CASE WHEN regexp_full_match(field[1], base64url)
            THEN try(decode(from_base64(translate(field[1], '-_', '+/')))) END AS document
    FROM (SELECT payload FROM voucher_scans UNION SELECT payload FROM till_entries)
), payload_parts AS (
    SELECT payload, field, CASE WHEN json_valid(document) THEN list_transform(
        json_extract(document, ['$.lsig.l', '$.lsig.sig', '$.sigkey']),
        lambda part: CASE WHEN json_type(part) = 'VARCHAR' AND regexp_full_match(part ->> '$', base64url)
            THEN from_base64(translate(part ->> '$', '-_', '+/')) END) END AS part
    FROM payload_documents
), well_formed_payloads AS (
    SELECT payload, field[2] AS addr, try_cast(field[4] AS BIGINT) AS fee,
        CASE WHEN regexp_full_match(field[3], '[0-9]{1,18}') THEN field[3]::BIGINT END AS dummy_amount,
        part[1] AS program, part[2] AS sig, part[3] AS sigkey
    FROM payload_parts WHERE regexp_full_match(field[4], '[0-9]{1,18}') AND list_count(part) = 3
), entries AS (
    SELECT DISTINCT request_id, entered_at, shop, class_name, w.* EXCLUDE (payload), micro AS amount,
        CASE WHEN micro IS NULL OR micro <= 0 THEN 'invalid_amount'
            WHEN coalesce(class_name, '') = '' THEN 'invalid_class' ELSE 'valid' END AS validity
    FROM till_entries LEFT JOIN well_formed_payloads w USING (payload) LEFT JOIN money ON amount_text = text
), screened AS (
    SELECT request_id, entered_at, e.addr AS sender, shop AS receiver, amount, fee,
        CASE WHEN e.addr IS NULL THEN 'bad_voucher' WHEN validity <> 'valid' THEN validity
            WHEN v.addr IS NULL THEN 'no_policy' WHEN list_contains(receivers, shop) IS NOT TRUE THEN 'receiver'
            WHEN amount > max_amount THEN 'amount' WHEN fee > max_fee THEN 'fee' ELSE 'approved' END AS verdict
    FROM entries e LEFT JOIN issued_vouchers v ON e.addr = v.addr
), requests AS (
    SELECT DISTINCT * FROM payment_requests
), readable_pages AS (
    SELECT * FROM ledger_pages WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.transactions') = 'ARRAY' END
), page_periods AS (
    SELECT page_id, shop, dates[1] AS start_date, dates[2] AS end_date FROM (
        SELECT *, list_transform([from_text, to_text], lambda t: CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d\d')
            THEN try_cast(regexp_replace(t, '(\d+)/(\d+)/(\d+)', '20\3-\1-\2') AS DATE) END) AS dates
        FROM ledger_pages)
), elements AS (
    SELECT page_id, element_no::INTEGER AS element_no, e ->> 'id' AS id, e ->> 'sender' AS sender,
        e ->> 'tx-type' AS tx_type, (e ->> 'round-time')::BIGINT AS round_time, (e ->> 'seq')::BIGINT AS seq,
        (e ->> 'fee')::BIGINT AS fee, (e -> 'payment-transaction' ->> 'amount')::BIGINT AS amount,
        e -> 'payment-transaction' ->> 'receiver' AS receiver, e ->> 'note' AS note
    FROM (SELECT page_id, unnest(items) AS e, generate_subscripts(items, 1) AS element_no
        FROM (SELECT page_id, json_extract(body, '$.transactions[*]') AS items FROM readable_pages))
), found_txns AS (
    SELECT * FROM elements
    WHERE id IS NOT NULL AND sender IS NOT NULL AND tx_type IS NOT NULL AND round_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, element_no) = 1
), merged_txns AS (
    SELECT id, sender, tx_type, round_time, seq, fee, amount, receiver, NULL::BIGINT AS page_id FROM txns
    UNION ALL
    SELECT id, sender, tx_type, round_time, seq, fee, amount, receiver, page_id FROM found_txns ANTI JOIN txns USING (id)
), upload_fields AS (
    SELECT file_id, received_at, (generate_subscripts(lines, 1) - 1)::INTEGER AS record_no,
        string_split(unnest(lines), ',') AS field
    FROM (SELECT *, list_filter(string_split(replace(body, chr(13), ''), chr(10)), lambda l: l <> '') AS lines
        FROM roster_files)
), upload_lines AS (
    SELECT file_id, received_at, record_no, len(field)::INTEGER AS n_fields,
        nullif(trim(field[1], ' '), '') AS anno_scolastico,
        try_cast(regexp_extract(field[2], '^ *([0-9]+) *$', 1) AS BIGINT) AS id_minore,
        try_cast(regexp_extract(field[3], '^ *([0-9]+) *$', 1) AS INTEGER) AS classe,
        try_cast(regexp_extract(field[4], '^ *([0-9]+) *$', 1) AS BIGINT) AS codice_scuola,
        n_fields <= 7 AND anno_scolastico IS NOT NULL AND id_minore IS NOT NULL
            AND classe IS NOT NULL AND codice_scuola IS NOT NULL AS accepted
    FROM upload_fields WHERE record_no > 0
), winning_updates AS (
    SELECT * FROM upload_lines WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY id_minore ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1
)
