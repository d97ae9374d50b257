quote_members AS (
    SELECT row_id, position, path[5:] AS name, kind, text,
           regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number,
           if(text = 'NaN' OR is_number AND isfinite(try_cast(text AS double)),
              try_cast(text AS double), NULL) AS price,
           if(is_number, try_cast(text AS decimal(38, 9)), NULL) AS quantity,
           try_cast(regexp_extract(
               text, '^([\d-]{10}T([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1
           ) AS timestamp) AS moment
    FROM json_values WHERE source = 'raw_quotes' AND starts_with(path, '$[]')
),
-- Every element of a quote document, however it is formed.
quote_elements AS (
    SELECT row_id, position,
           max(kind) FILTER (name = '') AS element_kind,
           max(text) FILTER (name = 'Datetime') AS time_text,
           max(kind) FILTER (name = 'Datetime') AS time_kind,
           max(moment) FILTER (name = 'Datetime') AS datetime,
           max(price) FILTER (name = 'Open') AS open,
           max(price) FILTER (name = 'High') AS high,
           max(price) FILTER (name = 'Low') AS low,
           max(price) FILTER (name = 'Close') AS close,
           max(price) FILTER (name = 'Adj Close') AS adj_close,
           max(quantity) FILTER (name = 'Volume') AS volume,
           max(price) FILTER (name = 'Dividends') AS dividends,
           max(quantity) FILTER (name = 'Stock Splits') AS stock_splits,
           coalesce(open, high, low, close, adj_close, volume) IS NOT NULL AS is_priced,
           count(text) FILTER (
               name IN ('Open', 'High', 'Low', 'Close', 'Adj Close', 'Dividends') AND price IS NULL
               OR name IN ('Volume', 'Stock Splits') AND quantity IS NULL
           ) = 0 AS has_readable_numbers,
           element_kind = 'OBJECT' AND has_readable_numbers
               AND (time_text IS NULL OR datetime IS NOT NULL) AS is_well_formed
    FROM quote_members GROUP BY row_id, position
),
quote_records AS (
    SELECT *, _ticker AS ticker,
           row_number() OVER (ORDER BY loaded_at NULLS FIRST, raw_uid, position) AS load_order
    FROM quote_elements JOIN raw_rows USING (row_id)
    WHERE is_well_formed AND _ticker IS NOT NULL AND datetime IS NOT NULL
),
priced_bars AS (
    FROM quote_records WHERE is_priced
    QUALIFY load_order = max(load_order) OVER (PARTITION BY ticker, datetime)
),
bars AS (
    FROM quote_records WHERE close > 0 AND NOT isnan(close)
    QUALIFY load_order = max(load_order) OVER (PARTITION BY ticker, datetime)
),
closes AS (
    SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
    FROM (SELECT ticker, datetime::date AS trade_date, arg_max(close, datetime) AS close
          FROM bars GROUP BY ALL)
)
