SELECT CASE grouping(account_number, month) WHEN 0 THEN 'account_month'
            WHEN 1 THEN 'account' ELSE 'currency' END AS level,
       currency, account_number, month, count(*) AS transactions,
       sum(if(amount > 0, amount, 0)) AS inflow, sum(if(amount < 0, amount, 0)) AS outflow,
       sum(amount) AS net
FROM transactions
WHERE status IN ('S', 'V') AND month IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
GROUP BY currency, ROLLUP (account_number, month)
