-- Every raw row, with its load time and whether it is valid JSON.
raw_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, md5(raw_value) AS raw_uid,
           md5(concat(raw_value, if(source = 'raw_quotes', concat('-', _ticker), ''))) AS text_key,
           if(regexp_full_match(_loaded_at, '[\d-]{10} ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?'),
              try_cast(_loaded_at AS timestamp), NULL) AS loaded_at,
           -- DuckDB would also accept NaN, infinity and trailing commas.
           json_valid(raw_value) AND NOT regexp_matches(
               regexp_replace(raw_value, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) AS is_valid
    FROM (SELECT 'raw_quotes' AS source, * FROM raw_quotes
          UNION ALL BY NAME SELECT 'raw_news' AS source, * FROM raw_news
          UNION ALL BY NAME SELECT 'raw_payments' AS source, * FROM raw_payments)
),
-- Every value of every valid document, with its path and its places in arrays.
-- Of a key that is given twice, the last counts.
walk AS (
    SELECT source, row_id, '$' AS path, []::int[] AS places, raw_value::json AS value
    FROM raw_rows WHERE is_valid
    UNION ALL
    SELECT source, row_id, path || coalesce('.' || names[number], '[]'),
           if(names = [], list_append(places, number::int - 1), places), child
    FROM (SELECT * EXCLUDE (children), unnest(children) AS child,
                 generate_subscripts(children, 1) AS number
          FROM (SELECT * EXCLUDE (value), json_keys(value) AS names,
                       json_extract(value, '$.*') || json_extract(value, '$[*]') AS children
                FROM walk))
    WHERE names = [] OR NOT list_contains(names[number + 1:], names[number])
),
json_values AS (
    SELECT source, row_id, path, places, places[1] AS position, json_type(value) AS kind,
           if(kind IN ('OBJECT', 'ARRAY'), value::varchar, value ->> '$') AS text
    FROM walk
)
