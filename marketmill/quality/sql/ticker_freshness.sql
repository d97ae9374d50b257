WITH loaded AS (
    SELECT _ticker AS ticker, count(*) AS loads, max(loaded_at) AS last_loaded
    FROM raw_rows WHERE _ticker IS NOT NULL GROUP BY ALL
)
SELECT ticker, coalesce(loads, 0) AS loads, last_loaded, last_bar,
       CASE WHEN watchlist.ticker IS NULL THEN 'unlisted'
            WHEN last_loaded IS NULL THEN 'never'
            WHEN last_loaded < '2024-04-30 12:00:00' THEN 'warn' ELSE 'pass' END AS status
FROM loaded FULL JOIN watchlist USING (ticker)
LEFT JOIN (SELECT ticker, max(datetime) AS last_bar FROM quote_records GROUP BY ALL) USING (ticker)
