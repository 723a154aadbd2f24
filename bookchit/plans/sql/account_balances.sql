SELECT addr, sum(got)::BIGINT AS received, sum(gave)::BIGINT AS sent, sum(fee)::BIGINT AS fees,
    received - sent - fees AS balance, (balance::DECIMAL(30, 0) * 0.000001)::DECIMAL(19, 6) AS balance_units
FROM (SELECT receiver AS addr, amount AS got, 0 AS gave, 0 AS fee FROM payments
    UNION ALL SELECT sender, 0, amount, fee FROM payments)
GROUP BY addr
