WITH current_records AS (
    FROM quote_records QUALIFY load_order = max(load_order) OVER (PARTITION BY ticker, datetime)
)
SELECT ticker, datetime::date AS action_date, action, arg_max(given, datetime) AS amount,
       NOT arg_max(is_priced, datetime) AS unpriced
FROM current_records,
     LATERAL (VALUES ('dividend', dividends), ('split', stock_splits)) AS actions (action, given)
WHERE given > 0 AND NOT isnan(given) GROUP BY ALL
