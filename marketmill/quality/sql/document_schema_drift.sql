SELECT source, path,
       CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(DISTINCT row_id) AS documents,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM json_values JOIN raw_rows USING (source, row_id) GROUP BY ALL
