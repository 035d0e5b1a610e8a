WITH means AS (
    SELECT date, ticker, adj_close, len(prices) AS known,
        if(known < 50, NULL, if(list_unique(prices[:50]) = 1, adj_close, list_sum(prices[:50]) / 50)) AS ma_fast,
        if(known < 200, NULL, if(list_unique(prices) = 1, adj_close, list_sum(prices) / 200)) AS ma_slow
    FROM trailing_prices
), sides AS (
    SELECT *, sign(ma_fast - ma_slow) AS side,
        side - lag(sign(ma_fast - ma_slow)) OVER (PARTITION BY ticker ORDER BY date) AS shift
    FROM means
)
SELECT date, ticker, adj_close, ma_fast, ma_slow, adj_close > ma_slow AS above_slow_ma,
    side * abs(shift) > 0 AS golden_cross, side * abs(shift) < 0 AS death_cross
FROM sides
