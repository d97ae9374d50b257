SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, side
                           ORDER BY abs(daily_return) DESC, ticker))::int AS rank,
       ticker, close, daily_return
FROM closes WHERE daily_return <> 0 QUALIFY rank <= 10
