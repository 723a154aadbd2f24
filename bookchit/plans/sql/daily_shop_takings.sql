WITH calendar AS (
    SELECT addr, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM purchases))::DATE AS today
    FROM shops
)
SELECT addr AS shop, today AS day, count(*) FILTER (p.day = today) AS purchases,
    count(DISTINCT sender) FILTER (p.day = today) AS buyers,
    coalesce(sum(p.amount) FILTER (p.day = today), 0)::BIGINT AS amount,
    coalesce(sum(p.amount) FILTER (p.day > today - 7), 0)::BIGINT AS amount_7d,
    count(DISTINCT sender) FILTER (p.day > today - 7) AS buyers_7d,
    coalesce(sum(p.amount), 0)::BIGINT AS amount_to_date
FROM calendar LEFT JOIN purchases p ON p.shop = addr AND p.day <= today GROUP BY addr, today
