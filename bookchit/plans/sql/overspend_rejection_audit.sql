SELECT request_id, sender, coalesce(sum(change), 0)::BIGINT AS balance,
    last(id ORDER BY round_time, seq, id) AS last_id,
    try_cast(try(amount + fee) - coalesce(sum(change), 0) AS BIGINT) AS shortfall, shortfall > 0 AS borne_out
FROM requests LEFT JOIN legs ON addr = sender AND ts < submitted_at
WHERE error_message LIKE '%tried to spend%' AND error_message NOT LIKE '%invalid :%'
GROUP BY request_id, sender, amount, fee
