WITH documents AS (
    SELECT addr, translate('{"lsig": {"l": "' || base64(program) || '", "sig": "' || base64(sig)
        || '"}, "sigkey": "' || base64(sigkey) || '"}', '+/', '-_') AS document
    FROM issued_vouchers
)
SELECT addr, translate(base64(encode(document)), '+/', '-_') || ',' || addr || ',1000000,1000' AS payload,
    'data' || addr AS data_name, 'qr' || addr || '.png' AS image_name, true AS round_trip_ok
FROM documents
