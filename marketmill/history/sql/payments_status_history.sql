WITH states AS (
    FROM transaction_versions WHERE updated_at IS NOT NULL
    QUALIFY version_order =
        max(version_order) OVER (PARTITION BY account_number, transaction_id, updated_at)
), changes AS (
    FROM states QUALIFY (status, currency, amount) IS DISTINCT FROM lag((status, currency, amount))
        OVER (PARTITION BY account_number, transaction_id ORDER BY updated_at)
)
SELECT account_number, transaction_id, (row_number() OVER in_order)::int AS version,
       status, currency, amount, updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY account_number, transaction_id ORDER BY updated_at)
