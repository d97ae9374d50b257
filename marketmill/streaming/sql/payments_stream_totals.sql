SELECT account_number, currency, status, count(*) AS transactions, sum(amount) AS total
FROM transactions GROUP BY ALL
