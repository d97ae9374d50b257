WITH dated AS (
    SELECT *, published_at::date AS news_date FROM mentions
), calendar AS (
    SELECT company, unnest(generate_series(min(dated.news_date), max(dated.news_date),
                                           INTERVAL 1 DAY))::date AS news_date
    FROM dated GROUP BY company
), days AS (
    SELECT company, news_date, count(id) AS articles, count(DISTINCT publisher) AS publishers
    FROM calendar LEFT JOIN dated USING (company, news_date) GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, sum(articles) OVER week, NULL)::bigint AS prior_week,
       7 * articles / nullif(prior_week, 0) AS surge
FROM days
WINDOW week AS (PARTITION BY company ORDER BY news_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
