WITH rates AS (
    SELECT currency, rate_date, usd_rate FROM exchange_rates WHERE usd_rate > 0 AND currency <> 'USD'
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC, usd_rate DESC) = 1
), valued AS (
    SELECT account_number, month, rate_date < initiated_on AS is_carried,
           round(amount::decimal(28,2) * if(moved.currency = 'USD', 1, usd_rate), 2) AS value
    FROM (FROM transactions WHERE status IN ('S', 'V') AND month IS NOT NULL
                              AND currency IS NOT NULL AND amount IS NOT NULL) AS moved
    ASOF LEFT JOIN rates ON rates.currency = moved.currency AND initiated_on >= rate_date
)
SELECT CASE grouping(account_number, month) WHEN 0 THEN 'account_month'
            WHEN 1 THEN 'account' ELSE 'all' END AS level,
       account_number, month, count(*) AS transactions, count(*) - count(value) AS unconverted,
       count(*) FILTER (is_carried) AS carried,
       sum(if(value > 0, value, 0)) AS inflow, sum(if(value < 0, value, 0)) AS outflow,
       inflow + outflow AS net
FROM valued GROUP BY ROLLUP (account_number, month) HAVING count(*) > 0
