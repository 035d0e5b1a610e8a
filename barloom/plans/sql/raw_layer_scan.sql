WITH delivered AS (
    SELECT 'raw_prices' AS relation, _source AS origin, _loaded_at AS moment, date || ticker AS natural_key,
        list_count([open, high, low, close, adj_close, volume, dividend, split_ratio]) < 8 AS incomplete
    FROM price_versions
    UNION ALL
    SELECT 'raw_tickers', _source, _loaded_at, ticker,
        groups IS NULL OR list_count([name, sector, industry, asset_type, benchmark]) < 5
    FROM raw_tickers
    UNION ALL
    SELECT 'load_log', mode, started_at, load_id,
        finished_at IS NULL OR error_message IS NULL OR metadata IS NULL
            OR list_count([universe_size, rows_appended, rows_unchanged, tickers_failed]) < 4
    FROM load_log
)
SELECT relation, origin, date_trunc('month', moment)::DATE AS load_month, count(*) AS row_count,
    count(DISTINCT natural_key) AS key_count, count(*) FILTER (incomplete) AS rows_with_nulls,
    min(moment) AS first_at, max(moment) AS last_at
FROM delivered GROUP BY ALL
