SELECT addr AS shop, make_timestamp(round_time * 1000000)::DATE AS day,
    count(*) AS payments, count(page_id) AS late_payments,
    coalesce(sum(amount) FILTER (receiver = addr), 0)::BIGINT AS received,
    coalesce(sum(amount) FILTER (sender = addr), 0)::BIGINT AS sent
FROM merged_txns JOIN shops ON addr IN (sender, receiver)
WHERE tx_type = 'pay' AND sender <> 'COUNCIL' GROUP BY 1, 2
