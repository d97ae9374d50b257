SELECT source, timestamp '2024-05-01 12:00:00' AS checked_at, max(loaded_at) AS max_loaded_at,
       count(row_id) - count(loaded_at) AS bad_stamps,
       date_diff('microsecond', max_loaded_at, checked_at) / 1e6 AS age_seconds,
       if(age_seconds <= 86400, 'pass', 'warn') AS status
FROM (VALUES ('raw_news'), ('raw_payments'), ('raw_quotes')) AS sources (source)
LEFT JOIN raw_rows USING (source) GROUP BY source
