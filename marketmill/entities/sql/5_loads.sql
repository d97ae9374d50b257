-- The landed files; those outside the layout have no provider, key or date.
placed_files AS (
    SELECT *, try_cast(regexp_extract(
               file_path, '^(?:news|quotes)/[a-z0-9][a-z0-9.-]*/(\d{4}-\d\d-\d\d)\.json$', 1
           ) AS date) AS logical_date,
           if(logical_date IS NULL, NULL, split_part(file_path, '/', 1)) AS provider,
           if(logical_date IS NULL, NULL, split_part(file_path, '/', 2)) AS file_key
    FROM landed_files
),
-- The three runs of a replayed history, and the first of them that sees each raw row.
runs (run, run_time) AS (
    VALUES (1, timestamp '2024-03-01'), (2, timestamp '2024-04-15'), (3, timestamp '2024-05-02')
),
arrivals AS (
    SELECT row_id, CASE WHEN loaded_at >= '2024-04-15' THEN 3
                        WHEN loaded_at >= '2024-03-01' THEN 2 ELSE 1 END AS first_run
    FROM raw_rows
),
raw_versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY source, uid ORDER BY run) AS valid_to
    FROM (SELECT *, text_key AS uid, md5(text_key || '-' || run_time) AS scd_id,
                 run_time AS updated_at, run_time AS valid_from
          FROM (FROM raw_rows JOIN arrivals USING (row_id) JOIN runs ON run >= first_run
                QUALIFY 1 = row_number() OVER (
                    PARTITION BY source, text_key, run
                    ORDER BY loaded_at DESC, _loaded_at DESC, raw_value DESC, _ticker DESC))
          QUALIFY [raw_value, _ticker, _loaded_at] IS DISTINCT FROM
              lag([raw_value, _ticker, _loaded_at]) OVER (PARTITION BY source, uid ORDER BY run))
)
