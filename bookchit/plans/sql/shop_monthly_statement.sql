WITH months AS (
    SELECT s.addr AS shop, date_trunc('month', day)::DATE AS month_start,
        coalesce(sum(amount) FILTER (receiver = s.addr AND v.addr IS NOT NULL), 0)::BIGINT AS voucher_income,
        coalesce(sum(amount) FILTER (receiver = s.addr AND v.addr IS NULL), 0)::BIGINT AS other_income,
        coalesce(sum(amount) FILTER (sender = s.addr AND receiver = 'MASTER'), 0)::BIGINT AS cashed_out,
        coalesce(sum(amount) FILTER (sender = s.addr AND receiver <> 'MASTER'), 0)::BIGINT AS other_sent,
        coalesce(sum(fee) FILTER (sender = s.addr), 0)::BIGINT AS fees
    FROM payments JOIN shops s ON s.addr IN (sender, receiver) LEFT JOIN issued_vouchers v ON v.addr = sender
    GROUP BY 1, 2
)
SELECT shop, month_start,
    (SELECT coalesce(sum(change), 0)::BIGINT FROM legs WHERE addr = shop AND day < month_start) AS opening,
    voucher_income, other_income, cashed_out, other_sent, fees,
    (SELECT sum(change)::BIGINT FROM legs WHERE addr = shop AND day <= last_day(month_start)) AS closing
FROM months
