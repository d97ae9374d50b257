WITH kept AS (
    FROM quote_records WHERE loaded_at IS NOT NULL
    QUALIFY load_order = max(load_order) OVER (PARTITION BY ticker, datetime, loaded_at)
)
SELECT ticker, datetime, loaded_at, lag(loaded_at) OVER loads AS previous_loaded_at,
       lag(close) OVER loads AS old_close, close AS new_close,
       lag(volume) OVER loads AS old_volume, volume AS new_volume
FROM kept WINDOW loads AS (PARTITION BY ticker, datetime ORDER BY loaded_at)
QUALIFY previous_loaded_at IS NOT NULL
    AND (old_close IS DISTINCT FROM close OR old_volume IS DISTINCT FROM volume)
