SELECT receiver AS shop, count(*) AS entries,
    count(*) FILTER (verdict = 'approved') AS n_approved,
    count(*) FILTER (verdict = 'bad_voucher') AS n_bad_voucher,
    count(*) FILTER (verdict = 'invalid_amount') AS n_invalid_amount,
    count(*) FILTER (verdict = 'invalid_class') AS n_invalid_class,
    count(*) FILTER (verdict = 'no_policy') AS n_no_policy,
    count(*) FILTER (verdict = 'receiver') AS n_receiver,
    count(*) FILTER (verdict = 'amount') AS n_amount,
    count(*) FILTER (verdict = 'fee') AS n_fee,
    avg((verdict <> 'approved')::INTEGER) AS refusal_rate,
    first(verdict ORDER BY alike DESC, verdict) FILTER (verdict <> 'approved') AS top_reason
FROM (SELECT *, count(*) OVER (PARTITION BY receiver, verdict) AS alike FROM screened) GROUP BY receiver
