SELECT ticker, trade_date, close, daily_return,
       if(count(close) OVER recent = 20, avg(close) OVER recent, NULL) AS sma_20,
       if(count(daily_return) OVER recent = 20, stddev_samp(daily_return) OVER recent, NULL)
           AS volatility_20
FROM closes WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
