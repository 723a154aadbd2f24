-- The rows of shop_takings_forecast, without the learned forecast.
SELECT addr AS shop, today AS day, coalesce(sum(amount) FILTER (p.day = today), 0)::BIGINT AS actual,
    coalesce(sum(amount) FILTER (DATE '2024-11-04' - p.day BETWEEN 1 AND 28), 0) / 28 AS baseline
FROM (SELECT addr, DATE '2024-11-04' + unnest(range(14))::INTEGER AS today FROM shops)
LEFT JOIN purchases p ON p.shop = addr GROUP BY addr, today
