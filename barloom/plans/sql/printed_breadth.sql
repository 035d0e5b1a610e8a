-- Breadth in whole percentages on every date that has signals.
SELECT date AS as_of, tickers_observed, printf('%.0f%%', 100 * coalesce(COLUMNS('pct_'), 0))
FROM fct_market_breadth WHERE date IN (SELECT date FROM signals_wide)
