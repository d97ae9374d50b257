SELECT company, time_bucket(INTERVAL 6 HOUR, published_at) - to_hours(hours) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(DISTINCT id) AS articles
FROM entries, unnest([0, 6, 12, 18]) AS earlier (hours)
WHERE company IS NOT NULL AND id IS NOT NULL AND published_at IS NOT NULL
GROUP BY company, window_start
