-- The signal fact takes its names from its columns, so only the dimension can hold a bad value.
SELECT 'dim_tickers' AS relation, 'asset_type' AS target, asset_type AS bad_value, count(*) AS row_count
FROM dim_tickers WHERE asset_type NOT IN ('stock', 'etf', 'index', 'mutualfund', 'unknown') GROUP BY asset_type
