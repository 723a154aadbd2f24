WITH moves AS (
    SELECT * FROM legs SEMI JOIN issued_vouchers USING (addr)
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM moves
), account_days AS (
    SELECT today, sum(change) AS balance, sum(change) FILTER (day = today AND incoming) AS got,
        sum(-change) FILTER (day = today AND NOT incoming) AS gave
    FROM calendar JOIN moves ON day <= today GROUP BY today, addr
)
SELECT today AS day, coalesce(sum(got), 0)::BIGINT AS inflow, coalesce(sum(gave), 0)::BIGINT AS outflow,
    sum(balance)::BIGINT AS outstanding, count(*) FILTER (balance > 110000) AS open_accounts
FROM account_days GROUP BY today
