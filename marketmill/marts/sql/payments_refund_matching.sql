WITH refunded AS (
    SELECT account_number, reference_id AS payment_id, currency, count(*) AS refunds,
           -sum(amount) AS refunded
    FROM transactions
    WHERE event_code = 'T1107' AND status = 'S' AND reference_type = 'TXN'
      AND reference_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN paid IS NULL THEN 'orphan' WHEN refunded < paid THEN 'partial'
               WHEN refunded = paid THEN 'full' ELSE 'excess' END AS outcome
FROM refunded
LEFT JOIN (SELECT account_number, transaction_id AS payment_id, currency, amount AS paid
           FROM transactions) USING (account_number, payment_id, currency)
