WITH slots AS (
    SELECT company, try_cast(regexp_extract(split_part(text, '+after:', 2), '^\d{4}-\d\d-\d\d') AS date) AS day,
           row_id IN (SELECT row_id FROM json_values WHERE path = '$.entries' AND kind = 'ARRAY') AS usable
    FROM searches JOIN json_values USING (row_id) WHERE path = '$.feed.link'
), files AS (
    SELECT split_part(file_path, '/', 2) AS company, try_cast(file_path[-15:-6] AS date) AS day,
           CASE WHEN json_valid(file_text) THEN json_type(file_text, '$.entries') = 'ARRAY' END AS usable
    FROM landed_files
    WHERE regexp_full_match(file_path, 'news/[a-z0-9][a-z0-9.-]*/\d{4}-\d\d-\d\d\.json')
), due AS (
    SELECT company, unnest(generate_series(greatest(min(day), DATE '2019-01-01'), DATE '2024-05-01',
                                           INTERVAL 1 DAY))::date AS day
    FROM (FROM slots UNION ALL FROM files) SEMI JOIN watchlist USING (company)
    WHERE day IS NOT NULL GROUP BY company
), owed AS (
    SELECT company, day, day - row_number() OVER (PARTITION BY company ORDER BY day)::int AS gap
    FROM due ANTI JOIN (FROM slots WHERE usable) USING (company, day)
)
SELECT company, day AS logical_date, if(usable, 'load', 'fetch') AS action,
       min(day) OVER run AS gap_start, count(*) OVER run AS gap_days
FROM owed LEFT JOIN files USING (company, day) WINDOW run AS (PARTITION BY company, gap)
