-- One row per load and ticker in its metadata.
SELECT DISTINCT load_id, started_at, ticker
FROM (SELECT *, unnest(try_cast(metadata AS JSON) ->> '$.tickers[*]') AS ticker FROM load_log)
WHERE ticker IS NOT NULL
