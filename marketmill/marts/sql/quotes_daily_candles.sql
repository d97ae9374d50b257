SELECT ticker, datetime::date AS trade_date,
       arg_min(open, datetime) FILTER (NOT isnan(open)) AS open,
       max(nullif(high, 'NaN')) AS high, min(nullif(low, 'NaN')) AS low,
       arg_max(close, datetime) AS close, sum(volume) AS volume,
       sum(close * volume) FILTER (volume > 0) / sum(volume::double) FILTER (volume > 0) AS vwap,
       count(*) AS bars
FROM bars GROUP BY ALL
