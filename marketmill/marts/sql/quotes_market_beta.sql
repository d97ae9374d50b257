WITH returns AS (
    SELECT ticker, daily_return AS own,
           median(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM closes WHERE daily_return IS NOT NULL
)
SELECT ticker, count(*) AS days,
       if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM returns GROUP BY ticker HAVING count(*) >= 20
