WITH kept AS (
    FROM report_pages JOIN raw_rows USING (row_id)
    WHERE account_number IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
      AND page IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY account_number, window_start, window_end, page
                                   ORDER BY loaded_at DESC, raw_uid DESC)
), reports AS (
    SELECT account_number, window_start, window_end, max(total_pages) AS total_pages,
           max(total_items) AS total_items, count(*) AS pages_loaded,
           sum(items)::bigint AS items_loaded, list(page) AS numbers
    FROM kept GROUP BY ALL
)
SELECT * EXCLUDE (numbers),
       len([n FOR n IN generate_series(1, total_pages) IF n NOT IN numbers]) AS missing_pages,
       coalesce(missing_pages = 0 AND items_loaded = total_items, false) AS complete
FROM reports
