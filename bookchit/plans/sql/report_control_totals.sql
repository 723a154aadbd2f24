WITH judged AS (
    SELECT payment_transaction.amount AS amount, CASE
        WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat'
        WHEN round_time < epoch(DATE '2024-09-01') OR round_time >= epoch(DATE '2024-11-01') THEN 'outside_period'
        WHEN tx_type <> 'pay' THEN 'not_payment'
        WHEN NOT EXISTS (FROM shops WHERE addr IN (sender, payment_transaction.receiver)) THEN 'no_shop'
        WHEN sender = 'COUNCIL' THEN 'council'
        WHEN NOT EXISTS (FROM accounts WHERE addr = sender) THEN 'unknown_sender'
        WHEN NOT EXISTS (FROM students WHERE addr = sender) THEN 'not_on_roster'
        ELSE 'reported' END AS outcome
    FROM ledger_txns
)
SELECT name AS outcome, count(judged.outcome) AS n_rows, coalesce(sum(amount), 0)::BIGINT AS amount
FROM unnest(['repeat', 'outside_period', 'not_payment', 'no_shop', 'council', 'unknown_sender', 'not_on_roster',
    'reported']) AS outcomes(name)
LEFT JOIN judged ON judged.outcome = name GROUP BY name
