WITH judged AS (
    SELECT 'raw_prices' AS relation, ticker,
        date IS NULL OR ticker IS NULL OR data_source IS NULL OR ingested_at IS NULL AS rejected,
        EXISTS (FROM raw_prices held WHERE held.date = old_row.date AND held.ticker = old_row.ticker
            AND _source = data_source AND _loaded_at = ingested_at) AS present,
        (SELECT count(*) FROM raw_prices held WHERE held.ticker = old_row.ticker) AS rows_before
    FROM legacy_prices old_row
    UNION ALL
    SELECT 'raw_tickers', ticker, ticker IS NULL OR updated_at IS NULL,
        EXISTS (FROM raw_tickers held WHERE held.ticker = old_row.ticker AND _loaded_at = updated_at),
        (SELECT count(*) FROM raw_tickers held WHERE held.ticker = old_row.ticker)
    FROM legacy_tickers old_row
)
SELECT relation, ticker, count(*) AS legacy_rows, count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (present) AS present_rows, legacy_rows - rejected_rows - present_rows AS copied_rows,
    max(rows_before) + copied_rows AS raw_rows_after,
    if(EXISTS (FROM judged WHERE rejected AND relation = 'raw_prices'), 'error', 'success') AS status
FROM judged GROUP BY relation, ticker
