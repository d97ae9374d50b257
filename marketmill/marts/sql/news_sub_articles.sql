WITH related AS (
    SELECT id, places[2] AS position,
           max(text) FILTER (path = '$.entries[].sub_articles[].url') AS url,
           max(text) FILTER (path = '$.entries[].sub_articles[].title') AS title,
           max(text) FILTER (path = '$.entries[].sub_articles[].publisher') AS publisher
    FROM articles JOIN json_values USING (row_id, position)
    WHERE starts_with(path, '$.entries[].sub_articles[]') GROUP BY ALL
)
SELECT related.*, linked_id
FROM related LEFT JOIN (SELECT link, min(id) AS linked_id FROM articles GROUP BY link) ON link = url
