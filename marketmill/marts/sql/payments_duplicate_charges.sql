SELECT account_number, transaction_id, first(transaction_id) OVER charges AS first_id,
       payer, invoice_id, currency, amount,
       date_diff('second', first(initiated_at) OVER charges, initiated_at) AS seconds_after
FROM transactions
WHERE event_code LIKE 'T00%' AND status = 'S' AND amount > 0 AND currency IS NOT NULL
  AND payer IS NOT NULL AND invoice_id IS NOT NULL AND initiated_at IS NOT NULL
WINDOW charges AS (PARTITION BY account_number, payer, invoice_id, currency, amount
                   ORDER BY initiated_at, transaction_id)
QUALIFY transaction_id <> first_id
