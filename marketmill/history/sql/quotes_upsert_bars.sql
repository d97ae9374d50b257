SELECT ticker, datetime, open, high, low, close, adj_close, volume, dividends, stock_splits,
       loaded_at
FROM priced_bars
