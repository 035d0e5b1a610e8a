-- The distinct versions of each bar, numbered from oldest to newest.
SELECT *, row_number() OVER (
    PARTITION BY date, ticker
    ORDER BY _loaded_at, _source, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
        adj_close NULLS FIRST, volume NULLS FIRST, dividend NULLS FIRST, split_ratio NULLS FIRST) AS version_no,
    struct_pack(open, high, low, close, adj_close, volume, dividend, split_ratio) AS content
FROM (SELECT DISTINCT * FROM price_versions)
