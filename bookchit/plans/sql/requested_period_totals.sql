SELECT page_id, shop, start_date, end_date,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN count(id) END AS payments,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN coalesce(sum(t.amount), 0)::BIGINT END AS amount
FROM page_periods LEFT JOIN txns t
    ON tx_type = 'pay' AND sender <> 'COUNCIL' AND shop IN (sender, receiver) AND day >= start_date AND day < end_date
GROUP BY page_id, shop, start_date, end_date
