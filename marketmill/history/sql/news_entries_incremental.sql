SELECT run AS refresh, published_at::date AS published_date, count(*) AS entries,
       count(*) FILTER (first_run = run) AS added, count(DISTINCT id) AS articles
FROM entries JOIN arrivals USING (row_id) JOIN runs ON run >= first_run GROUP BY ALL
