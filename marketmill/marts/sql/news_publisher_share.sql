SELECT company,
       (row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, publisher))::int AS rank,
       publisher, count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM mentions WHERE publisher IS NOT NULL GROUP BY company, publisher QUALIFY rank <= 5
