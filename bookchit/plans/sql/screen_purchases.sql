WITH funded AS (
    SELECT *, CASE WHEN verdict = 'approved' THEN
        (SELECT coalesce(sum(change), 0)::BIGINT FROM legs WHERE addr = sender AND ts < entered_at) END AS balance
    FROM screened
)
SELECT request_id, sender, receiver, amount, fee, balance,
    CASE WHEN amount::HUGEINT + fee > balance THEN 'overspend' ELSE verdict END AS verdict
FROM funded
