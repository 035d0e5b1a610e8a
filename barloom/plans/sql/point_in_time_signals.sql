WITH deadlines AS (
    SELECT DISTINCT ticker, date AS day, date + INTERVAL 36 HOUR AS deadline FROM raw_prices
), known AS (
    SELECT ticker, day, date, arg_max(content, version_no) AS bar
    FROM deadlines JOIN ordered_versions USING (ticker) WHERE date <= day AND _loaded_at <= deadline GROUP BY ALL
), series AS (
    SELECT ticker, day, list(bar.adj_close ORDER BY date DESC) AS prices
    FROM known WHERE bar.close IS NOT NULL AND bar.adj_close IS NOT NULL
    GROUP BY ticker, day HAVING max(date) = day
)
SELECT day AS date, ticker, prices[1] AS adj_close, prices[1] / nullif(prices[22], 0) - 1 AS return_21d,
    if(len(prices) < 20 OR list_unique(prices[:20]) = 1, NULL,
        (prices[1] - list_avg(prices[:20])) / list_stddev_samp(prices[:20])) AS zscore
FROM series
