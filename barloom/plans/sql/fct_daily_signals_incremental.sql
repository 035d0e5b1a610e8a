WITH stored AS (
    WITH raw_prices AS (SELECT * FROM main.raw_prices WHERE _loaded_at <= TIMESTAMP '2025-06-01')
    SELECT * FROM {{fct_daily_signals}}
), fresh AS (
    SELECT * FROM fct_daily_signals WHERE coalesce(date >= (SELECT max(date) - 7 FROM stored), true)
)
SELECT * FROM fresh UNION ALL SELECT * FROM stored ANTI JOIN fresh USING (date, ticker, signal_name)
