WITH found (kind, relation, target, violations) AS (
    SELECT 'not_null', relation, target, violations FROM dq_not_null
    UNION ALL SELECT 'unique', relation, target, violations FROM dq_unique
    UNION ALL SELECT 'accepted_values', relation, target, row_count FROM dq_accepted_values
    UNION ALL SELECT 'accepted_range', relation, target, 1 FROM dq_accepted_range
    UNION ALL SELECT 'relationships', relation, target, row_count FROM dq_relationships
    UNION ALL SELECT 'future_dated', 'fct_daily_prices', '*', count(*) FROM dq_future_dated
    UNION ALL SELECT 'negative_values', 'fct_daily_prices', '*', count(*) FROM dq_negative_values
    UNION ALL SELECT 'calendar_gaps', 'fct_daily_prices', '*', count(*) FROM dq_calendar_gaps
    UNION ALL VALUES
        ('accepted_values', 'dim_tickers', 'asset_type', 0),
        ('accepted_values', 'fct_daily_signals', 'signal_name', 0),
        ('accepted_range', 'stg_prices', 'volume', 0),
        ('accepted_range', 'realized_volatility', 'realized_vol', 0),
        ('accepted_range', 'realized_volatility', 'vol_percentile', 0),
        ('accepted_range', 'volume_stats', 'volume_ratio', 0),
        ('accepted_range', 'momentum_ranks', 'momentum_rank_21d', 0),
        ('accepted_range', 'fct_market_breadth', 'pct_above_slow_ma', 0),
        ('accepted_range', 'rsi_zscore', 'rsi', 0),
        ('relationships', 'fct_daily_prices', 'ticker', 0),
        ('relationships', 'fct_returns', 'ticker', 0),
        ('relationships', 'fct_daily_signals', 'ticker', 0),
        ('relationships', 'dim_tickers', 'benchmark', 0)
)
SELECT kind, relation, target, sum(violations)::BIGINT AS violations, if(sum(violations) = 0, 'pass', 'fail') AS status
FROM found WHERE relation <> 'raw_prices' GROUP BY ALL
