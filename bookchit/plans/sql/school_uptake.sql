SELECT codice_scuola, count(*) AS students, count(spent) AS buyers, count(spent) / count(*) AS uptake,
    median(spent) AS median_spent, rank() OVER (ORDER BY count(spent) / count(*) DESC) AS uptake_rank
FROM (SELECT codice_scuola, sum(amount)::DOUBLE AS spent FROM students LEFT JOIN purchases ON sender = addr
    GROUP BY id_minore, codice_scuola)
GROUP BY codice_scuola
