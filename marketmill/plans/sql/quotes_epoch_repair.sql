SELECT DISTINCT _ticker, epoch_ms(time_text::bigint) AS datetime,
       open, high, low, close, adj_close, volume, dividends, stock_splits
FROM quote_elements JOIN raw_rows USING (row_id)
WHERE time_kind = 'UBIGINT' AND try_cast(time_text AS bigint) <= 253402300799999
  AND has_readable_numbers AND is_priced
