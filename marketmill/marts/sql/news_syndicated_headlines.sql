WITH titled AS (
    SELECT *, trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' ') AS tidy,
           ' - ' || publisher AS ending,
           lower(if(ends_with(tidy, ending), left(tidy, -length(ending)), tidy)) AS headline
    FROM articles WHERE publisher IS NOT NULL
)
SELECT headline, count(*) AS articles, count(DISTINCT publisher) AS publishers,
       first(id ORDER BY published_at NULLS LAST, id) AS first_id,
       first(publisher ORDER BY published_at NULLS LAST, id) AS first_publisher,
       min(published_at) AS first_published
FROM titled WHERE headline <> '' GROUP BY headline HAVING publishers >= 2
