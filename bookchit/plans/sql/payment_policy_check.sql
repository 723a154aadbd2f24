WITH checked AS (
    SELECT request_id, (tx_type = 'pay') IS TRUE AS ok_type, (sender = addr) IS TRUE AS ok_sender,
        list_contains(receivers, receiver) IS TRUE AS ok_receiver, (amount <= max_amount) IS TRUE AS ok_amount,
        close_to IS NULL AS ok_close, rekey_to IS NULL AS ok_rekey, (fee <= max_fee) IS TRUE AS ok_fee,
        CASE WHEN addr IS NULL THEN 'no_policy' WHEN NOT ok_type THEN 'type' WHEN NOT ok_sender THEN 'sender'
            WHEN NOT ok_receiver THEN 'receiver' WHEN NOT ok_amount THEN 'amount' WHEN NOT ok_close THEN 'close'
            WHEN NOT ok_rekey THEN 'rekey' WHEN NOT ok_fee THEN 'fee' END AS first_failure
    FROM requests LEFT JOIN issued_vouchers ON addr = voucher_addr
)
SELECT * EXCLUDE (first_failure), first_failure IS NULL AS approved, first_failure FROM checked
