SELECT (3 - grouping(receiver) - grouping(codice_scuola) - grouping(classe))::INTEGER AS depth,
    receiver AS shop, codice_scuola, classe,
    count(*) AS payments, count(DISTINCT id_minore) AS students, sum(amount)::BIGINT AS amount
FROM payments JOIN owners ON addr = sender
WHERE receiver IN (SELECT addr FROM shops) AND sender <> 'COUNCIL' AND day >= '2024-09-01' AND day < '2024-11-01'
GROUP BY ROLLUP (receiver, codice_scuola, classe) HAVING count(*) > 0
