SELECT account_number, transaction_id, currency, initiated_at,
       lag(transaction_id) OVER ledger AS previous_id, ending_balance,
       lag(ending_balance::decimal(38, 2)) OVER ledger + amount AS expected_balance,
       ending_balance - expected_balance AS difference
FROM transactions
WHERE initiated_at IS NOT NULL AND amount IS NOT NULL AND ending_balance IS NOT NULL
  AND currency = balance_currency
WINDOW ledger AS (PARTITION BY account_number, currency ORDER BY initiated_at, transaction_id)
QUALIFY difference <> 0
