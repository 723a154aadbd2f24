SELECT id, sender, round_time, broken[1] AS first_failure, array_to_string(broken, ',') AS broken_rules FROM (
    SELECT *, list_filter([
        CASE WHEN tx_type <> 'pay' THEN 'type' END, CASE WHEN NOT list_contains(receivers, receiver) THEN 'receiver' END,
        CASE WHEN amount > max_amount THEN 'amount' END, CASE WHEN fee > max_fee THEN 'fee' END
    ], lambda name: name IS NOT NULL) AS broken
    FROM txns JOIN issued_vouchers ON addr = sender
) WHERE len(broken) > 0
