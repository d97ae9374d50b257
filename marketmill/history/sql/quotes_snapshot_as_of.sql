SELECT ticker, datetime, close, volume, quote_records.loaded_at, valid_from AS known_since
FROM quote_records JOIN raw_versions USING (row_id)
WHERE valid_from <= '2024-04-20' AND (valid_to IS NULL OR valid_to > '2024-04-20')
  AND close > 0 AND NOT isnan(close)
QUALIFY load_order = max(load_order) OVER (PARTITION BY ticker, datetime)
