SELECT id, shop, sender, round_time, amount,
    CASE WHEN EXISTS (FROM accounts WHERE addr = sender) THEN 'not_on_roster'
        WHEN EXISTS (FROM student_accounts WHERE addr = sender) THEN 'stale_registry_line'
        ELSE 'unknown_sender' END AS reason,
    EXISTS (FROM issued_vouchers WHERE addr = sender) AS has_voucher
FROM shop_payments
WHERE shop = receiver AND day >= '2024-09-01' AND day < '2024-11-01' AND NOT EXISTS (FROM students WHERE addr = sender)
