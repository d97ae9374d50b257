WITH calendar AS (
    SELECT ticker,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::date AS day
    FROM closes GROUP BY ticker
)
SELECT closes.ticker, day AS calendar_date, trade_date AS close_date, close,
       trade_date < day AS filled
FROM calendar ASOF JOIN closes ON closes.ticker = calendar.ticker AND day >= trade_date
WHERE isodow(day) <= 5
