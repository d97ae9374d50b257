SELECT uid, raw_value, _loaded_at, scd_id, updated_at, valid_from, valid_to
FROM raw_versions WHERE source = 'raw_news'
