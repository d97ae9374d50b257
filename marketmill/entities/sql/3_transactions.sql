payment_members AS (
    SELECT row_id, position, path, kind, text,
           replace(path, '$.transaction_details[].transaction_info.', '') AS name,
           if(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}'),
              make_timestamp(epoch_us(try_strptime(text, '%Y-%m-%dT%H:%M:%S%z'))), NULL) AS instant,
           if(regexp_full_match(text, '-?\d+'), try_cast(text AS int), NULL) AS number,
           if(regexp_full_match(text, '-?\d+(\.\d\d?0*)?'),
              try_cast(text AS decimal(18, 2)), NULL) AS money
    FROM json_values WHERE source = 'raw_payments'
),
-- The well-formed pages.
report_pages AS (
    SELECT row_id,
           max(text) FILTER (path = '$.account_number') AS account_number,
           max(instant) FILTER (path = '$.start_date') AS window_start,
           max(instant) FILTER (path = '$.end_date') AS window_end,
           max(number) FILTER (path = '$.page') AS page,
           max(number) FILTER (path = '$.total_items') AS total_items,
           max(number) FILTER (path = '$.total_pages') AS total_pages,
           count(*) FILTER (path = '$.transaction_details[]') AS items
    FROM payment_members GROUP BY row_id
    HAVING count(text) FILTER (
        path IN ('$.start_date', '$.end_date', '$.last_refreshed_datetime') AND instant IS NULL
        OR path IN ('$.page', '$.total_items', '$.total_pages') AND number IS NULL
    ) = 0
),
page_elements AS (
    SELECT row_id, position,
           max(text) FILTER (name = 'transaction_id') AS transaction_id,
           max(text) FILTER (name = 'paypal_account_id') AS payer,
           max(text) FILTER (name = 'paypal_reference_id') AS reference_id,
           max(text) FILTER (name = 'paypal_reference_id_type') AS reference_type,
           max(text) FILTER (name = 'transaction_event_code') AS event_code,
           max(text) FILTER (name = 'transaction_status') AS status,
           max(text) FILTER (name = 'invoice_id') AS invoice_id,
           max(instant) FILTER (name = 'transaction_initiation_date') AS initiated_at,
           try_cast(max(text[:7]) FILTER (name = 'transaction_initiation_date') || '-01' AS date)
               AS month,
           try_cast(max(text[:10]) FILTER (name = 'transaction_initiation_date') AS date)
               AS initiated_on,
           max(instant) FILTER (name = 'transaction_updated_date') AS updated_at,
           max(text) FILTER (name = 'transaction_amount.currency_code') AS currency,
           max(money) FILTER (name = 'transaction_amount.value') AS amount,
           max(text) FILTER (name = 'ending_balance.currency_code') AS balance_currency,
           max(money) FILTER (name = 'ending_balance.value') AS ending_balance,
           count(text) FILTER (
               name IN ('transaction_initiation_date', 'transaction_updated_date')
               AND instant IS NULL
           ) = 0 AS is_well_formed
    FROM payment_members WHERE starts_with(path, '$.transaction_details[]')
    GROUP BY row_id, position
),
transaction_versions AS (
    SELECT *, row_number() OVER (
               ORDER BY updated_at NULLS FIRST, loaded_at NULLS FIRST, raw_uid, position
           ) AS version_order
    FROM page_elements JOIN report_pages USING (row_id) JOIN raw_rows USING (row_id)
    WHERE is_well_formed AND account_number IS NOT NULL AND transaction_id IS NOT NULL
),
transactions AS (
    FROM transaction_versions
    QUALIFY version_order = max(version_order) OVER (PARTITION BY account_number, transaction_id)
)
