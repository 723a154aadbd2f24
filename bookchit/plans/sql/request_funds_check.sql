SELECT request_id, sender, try(amount + fee) AS cost, coalesce(b.balance, 0) AS balance,
    cost > coalesce(b.balance, 0) AS overspend
FROM requests LEFT JOIN balances b ON addr = sender
