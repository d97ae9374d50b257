WITH paused AS (
    SELECT *, loaded_at - lag(loaded_at) OVER (PARTITION BY source ORDER BY loaded_at) AS pause
    FROM raw_rows WHERE loaded_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY source ORDER BY loaded_at) AS run
    FROM paused
)
SELECT source, min(loaded_at) AS run_start, max(loaded_at) AS run_end, count(*) AS documents,
       count(*) FILTER (raw_value IS NULL) AS null_documents,
       count(*) FILTER (NOT is_valid) AS invalid_documents
FROM numbered GROUP BY source, run
