SELECT account_number, transaction_id, payer, reference_id, event_code, status, invoice_id,
       initiated_at, updated_at, currency, amount, loaded_at
FROM transactions
