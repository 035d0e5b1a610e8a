WITH named (relation, target, ticker) AS (
    SELECT 'fct_daily_prices', 'ticker', ticker FROM stg_prices
    UNION ALL SELECT 'fct_returns', 'ticker', ticker FROM fct_returns
    UNION ALL SELECT 'fct_daily_signals', 'ticker', ticker FROM fct_daily_signals
    UNION ALL SELECT 'dim_tickers', 'benchmark', benchmark FROM dim_tickers
)
SELECT relation, target, ticker AS missing_ticker, count(*) AS row_count
FROM named ANTI JOIN dim_tickers USING (ticker) GROUP BY ALL
