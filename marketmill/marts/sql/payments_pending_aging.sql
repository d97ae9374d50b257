SELECT account_number, currency, count(*) AS pending, sum(amount) AS pending_amount,
       first(transaction_id ORDER BY initiated_at NULLS LAST, transaction_id) AS oldest_id,
       (date '2024-05-01' - min(initiated_at)::date)::int AS oldest_age_days
FROM transactions WHERE status = 'P' GROUP BY ALL
