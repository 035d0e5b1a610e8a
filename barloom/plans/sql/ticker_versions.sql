-- One metadata version per ticker and load time.
SELECT * FROM raw_tickers
QUALIFY count(*) OVER (PARTITION BY ticker, _loaded_at) = row_number() OVER (
    PARTITION BY ticker, _loaded_at
    ORDER BY _source, name NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST, asset_type NULLS FIRST,
        groups NULLS FIRST, benchmark NULLS FIRST)
