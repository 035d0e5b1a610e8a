-- The eligible tickers' returns on the 63 latest dates, with 0 where they have none.
WITH grid AS (
    SELECT ticker, unnest((SELECT list(DISTINCT date ORDER BY date DESC)[:63] FROM stg_prices)) AS date
    FROM (SELECT DISTINCT ticker FROM stg_prices)
)
SELECT ticker, date, coalesce(return_1d, 0) AS value
FROM grid LEFT JOIN returns_multi_horizon USING (date, ticker)
WINDOW series AS (PARTITION BY ticker)
QUALIFY count(return_1d) OVER series >= 50 AND min(value) OVER series < max(value) OVER series
