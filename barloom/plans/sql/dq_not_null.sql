WITH counted AS (
    SELECT 'raw_prices' AS relation, count(*) AS rows_checked, count(COLUMNS(['close', 'adj_close']))
    FROM price_versions
    UNION ALL BY NAME SELECT 'sector_etf_map' AS relation, count(*) AS rows_checked, count(COLUMNS(*))
    FROM sector_etf_map
    UNION ALL BY NAME SELECT 'stg_prices' AS relation, count(*) AS rows_checked,
        count(COLUMNS(['date', 'ticker', 'close', 'adj_close']))
    FROM stg_prices
    UNION ALL BY NAME SELECT 'stg_tickers' AS relation, count(*) AS rows_checked, count(ticker) AS ticker
    FROM stg_tickers
    UNION ALL BY NAME SELECT 'returns_multi_horizon' AS relation, count(*) AS rows_checked,
        count(COLUMNS(['date', 'ticker']))
    FROM returns_multi_horizon
    UNION ALL BY NAME SELECT 'relative_strength' AS relation, count(*) AS rows_checked, count(benchmark) AS benchmark
    FROM relative_strength
    UNION ALL BY NAME SELECT 'dim_tickers' AS relation, count(*) AS rows_checked,
        count(COLUMNS(['ticker', 'benchmark']))
    FROM dim_tickers
    UNION ALL BY NAME SELECT 'fct_daily_prices' AS relation, count(*) AS rows_checked,
        count(COLUMNS(['date', 'ticker', 'adj_close']))
    FROM stg_prices
    UNION ALL BY NAME SELECT 'fct_daily_signals' AS relation, count(*) AS rows_checked,
        count(COLUMNS(['signal_name', 'value']))
    FROM fct_daily_signals
    UNION ALL BY NAME SELECT 'fct_market_breadth' AS relation, count(*) AS rows_checked, count(date) AS date
    FROM fct_market_breadth
)
SELECT relation, target, rows_checked, rows_checked - filled AS violations
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (relation, rows_checked)) INTO NAME target VALUE filled)
