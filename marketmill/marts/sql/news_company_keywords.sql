WITH words AS (
    SELECT company, word, count(DISTINCT id) AS mentions
    FROM mentions, unnest(regexp_extract_all(lower(title), '[\pL\p{Nd}]+')) AS titled (word)
    GROUP BY ALL
), scored AS (
    SELECT *, mentions * ln((SELECT count(DISTINCT company) FROM mentions WHERE title IS NOT NULL)
                            / count(*) OVER (PARTITION BY word)) AS score
    FROM words
)
SELECT company,
       (row_number() OVER (PARTITION BY company ORDER BY round(score, 6) DESC, word))::int AS rank,
       word, mentions, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
