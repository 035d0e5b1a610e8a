SELECT * FROM (
    SELECT 'raw_prices' AS relation, date, ticker FROM raw_prices
    UNION ALL SELECT 'fct_daily_prices', date, ticker FROM stg_prices
)
WHERE date > DATE '2025-06-27'
