-- The raw price versions with NaN as null.
SELECT * REPLACE (
    if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
    if(isnan(close), NULL, close) AS close, if(isnan(adj_close), NULL, adj_close) AS adj_close,
    if(isnan(dividend), NULL, dividend) AS dividend, if(isnan(split_ratio), NULL, split_ratio) AS split_ratio)
FROM raw_prices
