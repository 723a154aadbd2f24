WITH printed AS (
    SELECT addr, translate(base64(encode(translate('{"lsig": {"l": "' || base64(program) || '", "sig": "' || base64(sig)
        || '"}, "sigkey": "' || base64(sigkey) || '"}', '+/', '-_'))), '+/', '-_') || ',' || addr || ',1000000,1000' AS text
    FROM issued_vouchers
), failed AS (
    SELECT DISTINCT scan_id, seq, payload FROM voucher_scans
    WHERE payload <> '' AND payload NOT IN (
        SELECT payload FROM well_formed_payloads JOIN issued_vouchers USING (addr, program, sig, sigkey))
), near AS (
    -- One changed character leaves one half of the text as it was.
    SELECT payload, addr, text FROM (
        SELECT DISTINCT payload, payload[:length(payload) // 2] AS head, payload[length(payload) // 2 + 1:] AS tail
        FROM failed), printed
    WHERE starts_with(text, head) OR ends_with(text, tail)
), origins AS (
    SELECT payload, addr, 'cut' AS how, length(payload) + 1 AS position FROM near
    WHERE starts_with(text, payload) AND text <> payload
    UNION ALL
    SELECT payload, addr, 'changed', places[1] FROM (
        SELECT *, list_filter(range(1, length(text) + 1), lambda place: text[place] <> payload[place]) AS places
        FROM near WHERE length(text) = length(payload))
    WHERE len(places) = 1
), traced AS (
    SELECT payload, count(*) AS n, min(how) AS how, min(addr) AS addr, min(position) AS position FROM origins GROUP BY ALL
)
SELECT scan_id, seq, coalesce(n, 0) AS candidates,
    CASE WHEN n IS NULL THEN 'no_candidate' WHEN n > 1 THEN 'ambiguous' ELSE how END AS status,
    if(n = 1, addr, NULL) AS addr, if(n = 1, position, NULL)::INTEGER AS position
FROM failed LEFT JOIN traced USING (payload)
