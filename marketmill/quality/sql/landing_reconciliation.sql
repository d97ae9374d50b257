SELECT file_path, provider, file_key, logical_date, count(row_id) AS loads,
       max(loaded_at) AS last_loaded,
       CASE WHEN provider IS NULL THEN 'stray' WHEN file_text = '' THEN 'empty'
            WHEN loads = 0 THEN 'missing' WHEN loads = 1 THEN 'loaded' ELSE 'repeated' END AS status
FROM placed_files
LEFT JOIN raw_rows ON source = 'raw_' || provider AND raw_value = file_text
                  AND (provider = 'news' OR _ticker = file_key)
GROUP BY file_path, file_text, provider, file_key, logical_date
