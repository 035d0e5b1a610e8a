WITH moves AS (
    SELECT *,
        list_sum([greatest(prices[i] - prices[i + 1], 0) FOR i IN range(1, 15)]) AS risen,
        list_sum([greatest(prices[i + 1] - prices[i], 0) FOR i IN range(1, 15)]) AS fallen
    FROM trailing_prices
)
SELECT date, ticker,
    if(len(prices) < 15, NULL, if(fallen = 0, 100, 100 * (risen / (risen + fallen)))) AS rsi,
    if(len(prices) < 20 OR list_unique(prices[:20]) = 1, NULL,
        (adj_close - list_avg(prices[:20])) / list_stddev_samp(prices[:20])) AS zscore
FROM moves
