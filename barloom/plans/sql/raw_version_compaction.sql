-- NaN compares as null, but the kept rows come out as they are stored.
SELECT * EXCLUDE (content)
FROM (
    SELECT *, [
        if(isnan(cell), NULL, cell) FOR cell IN [open, high, low, close, adj_close, volume, dividend, split_ratio]
    ] AS content
    FROM raw_prices
)
QUALIFY content IS DISTINCT FROM lag(content) OVER (
    PARTITION BY date, ticker, _source ORDER BY _loaded_at, [(cell IS NOT NULL, cell) FOR cell IN content])
