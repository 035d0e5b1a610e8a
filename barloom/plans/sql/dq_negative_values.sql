SELECT date, ticker, open, high, low, close, adj_close, volume
FROM stg_prices WHERE least(open, high, low, close, adj_close, volume) < 0
