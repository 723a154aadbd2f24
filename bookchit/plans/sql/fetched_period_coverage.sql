WITH periods AS (
    SELECT * FROM page_periods SEMI JOIN readable_pages USING (page_id) WHERE end_date > start_date
), days AS (
    SELECT DISTINCT shop, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM periods
), stretches AS (
    SELECT shop, min(day) AS start_date, max(day) + 1 AS end_date
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY shop ORDER BY day))::INTEGER AS island FROM days)
    GROUP BY shop, island
)
SELECT *,
    (SELECT count(*) FROM periods p
        WHERE p.shop = s.shop AND p.start_date >= s.start_date AND p.end_date <= s.end_date) AS pages,
    (start_date - lag(end_date) OVER (PARTITION BY shop ORDER BY start_date))::INTEGER AS gap_days
FROM stretches s
