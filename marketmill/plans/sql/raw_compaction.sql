SELECT source, raw_uid, _ticker, strlen(raw_value) AS value_bytes, count(*) AS loads,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM raw_rows GROUP BY ALL
