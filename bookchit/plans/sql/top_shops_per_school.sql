SELECT codice_scuola, (row_number() OVER (PARTITION BY codice_scuola ORDER BY total DESC, shop))::INTEGER AS place,
    shop, n AS purchases, total AS amount, total / sum(total) OVER (PARTITION BY codice_scuola) AS share
FROM (SELECT codice_scuola, shop, count(*) AS n, sum(amount)::BIGINT AS total
    FROM purchases JOIN owners ON sender = addr WHERE codice_scuola IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3
