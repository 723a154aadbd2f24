WITH shown AS (
    SELECT DISTINCT scan_id, seq, shop, seen_at, string_split(payload, ',')[2] AS addr
    FROM voucher_scans WHERE shop IS NOT NULL AND len(string_split(payload, ',')) >= 4
), pauses AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY shop, addr ORDER BY seen_at) + INTERVAL 900 SECOND AS after_pause
    FROM shown
)
SELECT shop, addr, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS codes,
    count(DISTINCT scan_id) AS scans
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY shop, addr ORDER BY seen_at) AS visit FROM pauses)
GROUP BY shop, addr, visit
