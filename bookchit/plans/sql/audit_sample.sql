SELECT id, shop, sender, amount, count(*) OVER (PARTITION BY shop) AS population,
    least(population, greatest(3, ceil(population / 50)))::BIGINT AS sample_size, population / sample_size AS weight
FROM purchases QUALIFY row_number() OVER (PARTITION BY shop ORDER BY sha256('audit:' || id), id) <= sample_size
