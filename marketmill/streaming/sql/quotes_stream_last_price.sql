WITH board AS (
    SELECT ticker, max(datetime) AS last_at, arg_max(close, datetime) AS last_close
    FROM bars GROUP BY ticker
)
SELECT board.*, datetime AS previous_at, close AS previous_close, last_close / close - 1 AS change
FROM board
ASOF LEFT JOIN bars ON bars.ticker = board.ticker AND last_at::date::timestamp > datetime
