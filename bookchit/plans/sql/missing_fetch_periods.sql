WITH uncovered AS (
    SELECT addr, day FROM (SELECT addr, unnest(range(DATE '2024-09-01', DATE '2024-11-01', INTERVAL 1 DAY))::DATE AS day
        FROM shops)
    WHERE NOT EXISTS (FROM page_periods p JOIN readable_pages USING (page_id)
        WHERE p.shop = addr AND day >= start_date AND day < end_date)
)
SELECT addr AS shop, min(day) AS start_date, max(day) + 1 AS end_date, count(*)::INTEGER AS days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY addr ORDER BY day))::INTEGER AS island FROM uncovered)
GROUP BY addr, island
