WITH measured (relation, target, date, ticker, value, highest) AS (
    SELECT 'stg_prices', 'volume', date, ticker, volume::DOUBLE, NULL FROM stg_prices
    UNION ALL SELECT 'realized_volatility', 'realized_vol', date, ticker, realized_vol, NULL FROM realized_volatility
    UNION ALL SELECT 'volume_stats', 'volume_ratio', date, ticker, volume_ratio, NULL FROM volume_stats
    UNION ALL SELECT 'momentum_ranks', 'momentum_rank_21d', date, ticker, momentum_rank_21d, 1 FROM momentum_ranks
    UNION ALL SELECT 'realized_volatility', 'vol_percentile', date, ticker, vol_percentile, 1 FROM realized_volatility
    UNION ALL SELECT 'fct_market_breadth', 'pct_above_slow_ma', date, NULL, pct_above_slow_ma, 1 FROM fct_market_breadth
    UNION ALL SELECT 'rsi_zscore', 'rsi', date, ticker, rsi, 100 FROM rsi_zscore
)
SELECT * EXCLUDE (highest) FROM measured WHERE value < 0 OR value > highest
