SELECT date, bar.ticker, adj_close, name, sector, industry, asset_type, valid_from
FROM stg_prices bar ASOF LEFT JOIN tickers_snapshot held ON bar.ticker = held.ticker AND date::TIMESTAMP >= valid_from
