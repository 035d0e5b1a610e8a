WITH old_rows AS (
    WITH raw_prices AS (SELECT * RENAME (data_source AS _source, ingested_at AS _loaded_at) FROM legacy_prices)
    SELECT *, struct_pack(open, high, low, close, adj_close, volume, dividend, split_ratio) AS content
    FROM {{price_versions}}
), held AS (
    SELECT date, ticker, _source, _loaded_at, list(content) AS contents FROM ordered_versions GROUP BY ALL
)
SELECT date, ticker, _source AS data_source, _loaded_at AS ingested_at,
    if(contents IS NULL, 'missing', 'differs') AS problem
FROM old_rows LEFT JOIN held USING (date, ticker, _source, _loaded_at)
WHERE contents IS NULL OR list_bool_and([one IS DISTINCT FROM content FOR one IN contents])
