SELECT *, (epoch_us(TIMESTAMP '2025-06-27 22:00:00') - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'table' AS scope, 'raw_prices' AS subject, max(_loaded_at) AS last_loaded_at FROM raw_prices
    UNION ALL
    SELECT 'ticker', ticker, max(_loaded_at) FROM raw_prices GROUP BY ticker
)
