searches AS (
    SELECT row_id, nullif(regexp_extract(text, '\?q=([^+&]*)', 1), '') AS company
    FROM json_values WHERE source = 'raw_news' AND path = '$.feed.link'
),
entries AS (
    SELECT *,
           if(regexp_full_match(published, '[A-Za-z]{3}, \d\d [A-Z][a-z]{2} \d{4} [\d:]{8} GMT'),
              try_strptime(published[6:], '%d %b %Y %H:%M:%S GMT'), NULL) AS published_at,
           row_number() OVER (ORDER BY loaded_at NULLS FIRST, raw_uid, position) AS load_order
    FROM (SELECT row_id, position,
                 max(text) FILTER (path = '$.entries[].id') AS id,
                 max(text) FILTER (path = '$.entries[].title') AS title,
                 max(text) FILTER (path = '$.entries[].link') AS link,
                 max(text) FILTER (path = '$.entries[].published') AS published,
                 max(text) FILTER (path = '$.entries[].source.title') AS publisher
          FROM json_values WHERE source = 'raw_news' AND starts_with(path, '$.entries[]')
          GROUP BY ALL)
    JOIN raw_rows USING (row_id) LEFT JOIN searches USING (row_id)
),
articles AS (
    FROM entries WHERE id IS NOT NULL QUALIFY load_order = max(load_order) OVER (PARTITION BY id)
),
mentions AS (
    FROM entries WHERE id IS NOT NULL AND company IS NOT NULL
    QUALIFY load_order = max(load_order) OVER (PARTITION BY company, id)
)
