WITH active AS (
    SELECT account_number, balance_currency AS currency, initiated_at::date AS day, count(*) AS n,
           last(ending_balance ORDER BY initiated_at, transaction_id) AS closing_balance
    FROM transactions
    WHERE initiated_at IS NOT NULL AND balance_currency IS NOT NULL AND ending_balance IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT account_number, currency,
           unnest(generate_series(min(active.day), max(active.day), INTERVAL 1 DAY))::date AS day
    FROM active GROUP BY account_number, currency
)
SELECT account_number, currency, calendar.day AS balance_date, closing_balance,
       if(active.day = calendar.day, n, 0) AS transactions
FROM calendar ASOF JOIN active USING (account_number, currency, day)
