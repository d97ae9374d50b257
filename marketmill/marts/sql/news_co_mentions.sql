WITH found AS (
    SELECT company, id, count(*) OVER (PARTITION BY company) AS articles FROM mentions
)
SELECT a.company AS company_a, b.company AS company_b, count(*) AS shared,
       a.articles AS articles_a, b.articles AS articles_b,
       shared / (a.articles + b.articles - shared) AS jaccard
FROM found AS a JOIN found AS b ON a.id = b.id AND a.company < b.company
GROUP BY a.company, b.company, a.articles, b.articles
