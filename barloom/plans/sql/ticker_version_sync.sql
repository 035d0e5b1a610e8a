SELECT ticker,
    if(stored._source IS NULL, coalesce(nullif(long_name, ''), short_name), stored.name) AS name,
    if(stored._source IS NULL, info.sector, stored.sector) AS sector,
    if(stored._source IS NULL, info.industry, stored.industry) AS industry,
    CASE
        WHEN stored._source IS NOT NULL THEN stored.asset_type
        WHEN lower(quote_type) = 'equity' THEN 'stock'
        ELSE coalesce(nullif(lower(quote_type), ''), 'unknown')
    END AS asset_type,
    tracked.groups, tracked.benchmark, 'main_feed' AS _source, TIMESTAMP '2025-06-27 22:00:00' AS _loaded_at
FROM universe_resolve tracked
LEFT JOIN newest_ticker_versions stored USING (ticker) LEFT JOIN provider_info info USING (ticker)
WHERE coalesce(stored.groups, []) IS DISTINCT FROM tracked.groups OR stored.benchmark IS DISTINCT FROM tracked.benchmark
