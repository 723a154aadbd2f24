WITH sightings AS (
    SELECT scan_id, shop, addr, min(seen_at) AS seen_at
    FROM voucher_scans JOIN issued_vouchers ON addr = string_split(payload, ',')[2] WHERE shop IS NOT NULL GROUP BY ALL
)
SELECT addr, a.shop AS shop_a, b.shop AS shop_b, count(*) AS clashes, min(least(a.seen_at, b.seen_at)) AS first_seen,
    min(abs(epoch_us(a.seen_at) - epoch_us(b.seen_at))) AS min_gap_micros
FROM sightings a JOIN sightings b USING (addr)
WHERE a.shop < b.shop AND a.scan_id <> b.scan_id AND abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 600000000
GROUP BY ALL
