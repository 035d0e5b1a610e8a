SELECT bar.date, bar.ticker,
    max(bar.adj_close / past.adj_close - 1) FILTER (horizon = 1) AS return_1d,
    max(bar.adj_close / past.adj_close - 1) FILTER (horizon = 5) AS return_5d,
    max(bar.adj_close / past.adj_close - 1) FILTER (horizon = 21) AS return_21d,
    max(bar.adj_close / past.adj_close - 1) FILTER (horizon = 63) AS return_63d,
    max(bar.adj_close / past.adj_close - 1) FILTER (horizon = 252) AS return_252d
FROM (SELECT *, unnest([1, 5, 21, 63, 252]) AS horizon FROM numbered_bars) bar
LEFT JOIN (SELECT * FROM numbered_bars WHERE adj_close <> 0) past
    ON past.ticker = bar.ticker AND past.bar_no = bar.bar_no - horizon
GROUP BY ALL
