-- Each bar with up to 200 prices, from its own backwards.
SELECT date, ticker, adj_close,
    list_reverse(list(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING)) AS prices
FROM stg_prices
