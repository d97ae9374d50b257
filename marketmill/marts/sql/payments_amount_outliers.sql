WITH payments AS (
    FROM transactions WHERE event_code LIKE 'T00%' AND currency IS NOT NULL AND amount > 0
), quartiles AS (
    SELECT account_number, currency,
           list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM payments GROUP BY ALL HAVING count(*) >= 20
)
SELECT account_number, transaction_id, currency, amount, q1, q3,
       q3 + 3 * (q3::decimal(38, 2) - q1) AS threshold
FROM payments JOIN quartiles USING (account_number, currency) WHERE amount > threshold
