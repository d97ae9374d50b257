WITH news AS (
    FROM mentions JOIN watchlist USING (company) WHERE published_at IS NOT NULL
)
SELECT news.ticker, id, company, published_at,
       ended.datetime AS before_at, ended.close AS before_close,
       begun.datetime AS after_at, begun.close AS after_close,
       begun.close / ended.close - 1 AS reaction
FROM news
ASOF LEFT JOIN bars AS ended
    ON ended.ticker = news.ticker AND published_at - INTERVAL 60 MINUTE >= ended.datetime
ASOF LEFT JOIN bars AS begun ON begun.ticker = news.ticker AND published_at <= begun.datetime
