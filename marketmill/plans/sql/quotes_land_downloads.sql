WITH landed AS (
    FROM fetched_bars
    WHERE regexp_full_match(ticker, '[a-z0-9][a-z0-9.-]*')
      AND (bar_time IS NULL OR bar_time >= run_date
           AND bar_time < run_date + CASE isodow(run_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END)
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, run_date)
)
SELECT format('quotes/{}/{}.json', ticker, run_date) AS file_path, ticker, run_date,
       count(*) AS records, count(*) FILTER (isfinite(close_price) IS NOT TRUE) AS null_closes,
       min(bar_time) AS first_bar, max(bar_time) AS last_bar,
       sum(volume)::decimal(38, 9) AS total_volume
FROM landed GROUP BY ALL
