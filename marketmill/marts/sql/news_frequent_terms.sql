WITH titled AS (
    SELECT id, title, date_trunc('week', published_at)::date AS week,
           count(*) OVER (PARTITION BY week) AS week_articles
    FROM articles WHERE title IS NOT NULL AND published_at IS NOT NULL
)
SELECT week, word, week_articles, count(DISTINCT id) AS count_estimate
FROM titled, unnest(regexp_extract_all(lower(title), '[\pL\p{Nd}]+')) AS words (word)
GROUP BY week, word, week_articles HAVING 50 * count_estimate >= week_articles
