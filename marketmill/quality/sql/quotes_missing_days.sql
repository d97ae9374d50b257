WITH covered AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date
    FROM closes WHERE isodow(trade_date) <= 5
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM covered
JOIN (SELECT DISTINCT trade_date AS day FROM covered) ON day > trade_date AND day < next_date
GROUP BY ticker, trade_date
