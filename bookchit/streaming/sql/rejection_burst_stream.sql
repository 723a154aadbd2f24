WITH judged AS (
    SELECT voucher_addr, time_bucket(INTERVAL 5 MINUTE, submitted_at) - to_minutes(unnest([0, 5])) AS window_start,
        tx_type = 'pay' AND sender = addr AND list_contains(receivers, receiver) AND amount <= max_amount
            AND fee <= max_fee AND close_to IS NULL AND rekey_to IS NULL AS passes
    FROM requests LEFT JOIN issued_vouchers ON addr = voucher_addr WHERE voucher_addr IS NOT NULL
)
SELECT voucher_addr, window_start, count(*) AS requests, count(*) FILTER (passes IS NOT TRUE) AS refused
FROM judged GROUP BY 1, 2 HAVING refused >= 5
