WITH peaked AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY datetime) AS peak_close FROM bars
), troughs AS (
    SELECT ticker, 1 - close / peak_close AS max_drawdown, peak_close,
           datetime AS trough_at, close AS trough_close
    FROM peaked
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker ORDER BY max_drawdown DESC, datetime)
)
SELECT ticker, max_drawdown, min(datetime) FILTER (close = peak_close) AS peak_at, peak_close,
       trough_at, trough_close,
       min(datetime) FILTER (datetime > trough_at AND close >= peak_close) AS recovered_at
FROM troughs JOIN bars USING (ticker) GROUP BY ALL
