WITH lags AS (
    SELECT datetime, date_diff('microsecond', datetime, min(loaded_at)) / 1e6 AS lag
    FROM quote_records WHERE loaded_at IS NOT NULL GROUP BY ticker, datetime
)
SELECT datetime::date AS bar_date, count(*) AS bars, count(*) FILTER (lag > 86400) AS late_bars,
       quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.95) AS p95_lag,
       max(lag) AS max_lag
FROM lags GROUP BY ALL
