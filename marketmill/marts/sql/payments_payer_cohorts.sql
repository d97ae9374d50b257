WITH payments AS (
    SELECT *, min(month) OVER (PARTITION BY account_number, payer) AS cohort_month
    FROM transactions
    WHERE event_code LIKE 'T00%' AND status = 'S' AND payer IS NOT NULL AND month IS NOT NULL
), cohorts AS (
    SELECT account_number, cohort_month, count(DISTINCT payer) AS cohort_size
    FROM payments GROUP BY ALL
)
SELECT account_number, cohort_month, date_diff('month', cohort_month, month)::int AS months_since,
       count(DISTINCT payer) AS payers, cohort_size, payers / cohort_size AS retention
FROM payments JOIN cohorts USING (account_number, cohort_month)
GROUP BY account_number, cohort_month, month, cohort_size
