WITH news AS (
    SELECT ticker, published_at::date AS day, count(*) AS articles
    FROM mentions JOIN watchlist USING (company) WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT ticker, day, company, close, daily_return, coalesce(articles, 0) AS articles
FROM (SELECT *, trade_date AS day FROM closes) FULL JOIN news USING (ticker, day)
JOIN watchlist USING (ticker)
