WITH held (relation, copies) AS (
    SELECT 'sector_etf_map', count(*) FROM sector_etf_map GROUP BY ticker
    UNION ALL SELECT 'stg_tickers', count(*) FROM stg_tickers GROUP BY ticker
    UNION ALL SELECT 'dim_tickers', count(*) FROM dim_tickers GROUP BY ticker
    UNION ALL SELECT 'fct_market_breadth', count(*) FROM fct_market_breadth GROUP BY date
    UNION ALL SELECT 'stg_prices', count(*) FROM stg_prices GROUP BY date, ticker
    UNION ALL SELECT 'returns_multi_horizon', count(*) FROM returns_multi_horizon GROUP BY date, ticker
    UNION ALL SELECT 'moving_averages', count(*) FROM moving_averages GROUP BY date, ticker
    UNION ALL SELECT 'fct_daily_prices', count(*) FROM stg_prices GROUP BY date, ticker
    UNION ALL SELECT 'fct_returns', count(*) FROM fct_returns GROUP BY date, ticker
    UNION ALL SELECT 'fct_daily_signals', count(*) FROM fct_daily_signals GROUP BY date, ticker, signal_name
    UNION ALL SELECT 'raw_prices', count(*) FROM raw_prices GROUP BY date, ticker, _source, _loaded_at
), declared (relation, target) AS (
    VALUES
        ('sector_etf_map', 'ticker'),
        ('stg_tickers', 'ticker'),
        ('dim_tickers', 'ticker'),
        ('fct_market_breadth', 'date'),
        ('stg_prices', 'date,ticker'),
        ('returns_multi_horizon', 'date,ticker'),
        ('moving_averages', 'date,ticker'),
        ('fct_daily_prices', 'date,ticker'),
        ('fct_returns', 'date,ticker'),
        ('fct_daily_signals', 'date,ticker,signal_name'),
        ('raw_prices', 'date,ticker,_source,_loaded_at')
)
SELECT relation, target, coalesce(sum(copies), 0)::BIGINT AS rows_checked, count(*) FILTER (copies > 1) AS violations,
    rows_checked - count(copies) AS surplus_rows
FROM declared LEFT JOIN held USING (relation) GROUP BY relation, target
