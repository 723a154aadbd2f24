WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32),
        lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[bits[5 * i + 1 : 5 * i + 5]::BIT::INTEGER + 1]
    ), '') AS payload_digest,
    if(row_number() OVER same = 1, 'response', 'revisit') AS record_type,
    if(row_number() OVER same > 1, first_value(page_id) OVER same, NULL) AS refers_to
FROM payloads WINDOW same AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
