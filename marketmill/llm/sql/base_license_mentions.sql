WITH worded AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts
),
places AS (
    SELECT doc_id, i - 1 AS place, CASE
        WHEN words[i : i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[i : i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[i : i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS named
    FROM worded, unnest(range(1, len(words))) AS starts(i)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT named, ',' ORDER BY named), '') AS base_labels
FROM worded LEFT JOIN (FROM places WHERE named IS NOT NULL) USING (doc_id) GROUP BY ALL
