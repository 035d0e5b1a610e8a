WITH described AS (
    WITH raw_tickers AS (
        SELECT ticker, nullif(COLUMNS(['name', 'sector', 'industry', 'asset_type']), ''),
            nullif(array_to_string(groups, '|'), '') AS groups, benchmark, _source, _loaded_at
        FROM main.raw_tickers
    )
    SELECT * EXCLUDE (_source) FROM {{stg_tickers}}
), priced AS (
    SELECT ticker, bar_count, date AS last_date, adj_close AS last_adj_close FROM numbered_bars WHERE bar_no = bar_count
)
SELECT described.*, coalesce(benchmark, 'MKTWIDE') AS benchmark,
    (SELECT count(*) FROM raw_prices held WHERE held.ticker = described.ticker) AS raw_rows,
    coalesce(bar_count, 0) AS bar_count, last_date, last_adj_close
FROM described LEFT JOIN sector_etf_map USING (ticker) LEFT JOIN priced USING (ticker)
