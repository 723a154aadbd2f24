SELECT shop, date_trunc('hour', ts) AS hour_start, count(*) AS purchases, count(DISTINCT sender) AS buyers,
    sum(amount)::BIGINT AS amount, max(purchases.amount) AS largest
FROM purchases GROUP BY 1, 2
