SELECT shop, sender, id, amount, receiver, ctime AS date
FROM shop_payments WHERE day >= '2024-09-01' AND day < '2024-11-01'
