SELECT id, title, link, publisher, published_at, first_loaded, last_loaded
FROM articles
JOIN (SELECT id, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
      FROM entries GROUP BY id) USING (id)
