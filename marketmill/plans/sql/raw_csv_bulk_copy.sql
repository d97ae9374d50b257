SELECT source, md5(nullif(raw_value, '')) AS raw_uid, strlen(nullif(raw_value, '')) AS value_bytes,
       nullif(_ticker, '') AS _ticker, nullif(_loaded_at, '') AS _loaded_at
FROM raw_rows
