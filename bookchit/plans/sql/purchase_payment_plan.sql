SELECT request_id, addr AS voucher_addr, 'pay' AS tx_type, addr AS sender, shop AS receiver, amount, fee,
    NULL::VARCHAR AS close_to, NULL::VARCHAR AS rekey_to, 'Class Name: ' || class_name AS note,
    'https://explorer.example/address/' || addr AS history_link
FROM entries WHERE addr IS NOT NULL AND validity = 'valid'
