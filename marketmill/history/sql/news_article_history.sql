WITH states AS (
    FROM entries JOIN arrivals USING (row_id) JOIN runs ON run = first_run WHERE id IS NOT NULL
    QUALIFY load_order = max(load_order) OVER (PARTITION BY id, run)
), changes AS (
    FROM states QUALIFY [title, link, published] IS DISTINCT FROM
        lag([title, link, published]) OVER (PARTITION BY id ORDER BY run)
)
SELECT id, title, link, published, run_time AS valid_from,
       lead(run_time) OVER (PARTITION BY id ORDER BY run) AS valid_to
FROM changes
