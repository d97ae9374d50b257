WITH misshapen AS (
    SELECT row_id FROM json_values
    WHERE path = '$' AND kind <> if(source = 'raw_quotes', 'ARRAY', 'OBJECT')
       OR source = 'raw_news' AND path = '$.entries' AND kind <> 'ARRAY'
       OR source = 'raw_payments' AND path = '$.transaction_details' AND kind <> 'ARRAY'
), unreadable AS (
    SELECT row_id FROM raw_rows ANTI JOIN report_pages USING (row_id) WHERE source = 'raw_payments'
    UNION SELECT row_id FROM page_elements WHERE NOT is_well_formed
    UNION SELECT row_id FROM quote_elements WHERE NOT is_well_formed AND element_kind <> 'NULL'
), judged AS (
    SELECT *, CASE WHEN raw_value IS NULL THEN 'null_value'
                   WHEN NOT is_valid THEN 'invalid_json'
                   WHEN row_id IN (FROM misshapen) THEN 'wrong_shape'
                   WHEN row_id IN (FROM unreadable) THEN 'unreadable_field' END AS reason
    FROM raw_rows
)
SELECT source, reason, raw_value, _ticker, _loaded_at FROM judged WHERE reason IS NOT NULL
