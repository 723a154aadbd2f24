-- The rows of spending_segments, without the learned segment.
SELECT sender AS addr, count(*) AS purchases, sum(amount)::BIGINT AS spent, count(DISTINCT shop) AS n_shops,
    ((max(round_time) - min(round_time)) // 86400)::INTEGER AS span_days
FROM purchases GROUP BY sender
