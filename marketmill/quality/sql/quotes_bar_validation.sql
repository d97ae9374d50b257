WITH comparable AS (
    SELECT *, nullif(open, 'NaN') AS o, nullif(high, 'NaN') AS h,
              nullif(low, 'NaN') AS l, nullif(close, 'NaN') AS c
    FROM priced_bars
)
SELECT ticker, datetime, rule, open, high, low, close, volume
FROM comparable, LATERAL (VALUES
    ('missing_value', o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR volume IS NULL),
    ('nonpositive_price', o <= 0 OR h <= 0 OR l <= 0 OR c <= 0),
    ('out_of_range', h < o OR h < l OR h < c OR l > o OR l > c),
    ('negative_volume', volume < 0)
) AS rules (rule, is_broken)
WHERE is_broken
