WITH gaps AS (
    SELECT *, row_number() OVER alike AS place, round_time - lag(round_time) OVER alike AS gap_seconds FROM purchases
    WINDOW alike AS (PARTITION BY sender, shop, amount ORDER BY round_time, seq, id)
), runs AS (
    SELECT *, count(*) FILTER (gap_seconds > 120) OVER (PARTITION BY sender, shop, amount ORDER BY place) AS run_no FROM gaps
)
SELECT id, sender, shop, amount, first_value(id) OVER run AS first_id, gap_seconds, row_number() OVER run AS charge_no
FROM runs WINDOW run AS (PARTITION BY sender, shop, amount, run_no ORDER BY place) QUALIFY charge_no > 1
