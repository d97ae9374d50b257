WITH actions AS (
    SELECT ticker, datetime::date AS day, max(stock_splits) FILTER (stock_splits > 0) AS split,
           max(dividends) FILTER (dividends > 0 AND NOT isnan(dividends)) AS dividend
    FROM quote_records GROUP BY ALL
), multipliers AS (
    SELECT actions.ticker, day,
           if(dividend < close, 1 - dividend / close, 1) / coalesce(split, 1) AS multiplier
    FROM actions ASOF LEFT JOIN closes ON closes.ticker = actions.ticker AND day > trade_date
)
SELECT closes.ticker, trade_date, close, coalesce(product(multiplier), 1) AS factor,
       close * factor AS adjusted_close
FROM closes LEFT JOIN multipliers ON multipliers.ticker = closes.ticker AND day > trade_date
GROUP BY closes.ticker, trade_date, close
