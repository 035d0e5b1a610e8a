WITH pieces AS (
    SELECT load_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT load_id, string_split(error_message, '; ') AS parts FROM load_log WHERE status = 'partial')
)
SELECT ticker, count(DISTINCT load_id) AS failed_loads,
    (SELECT count(*) FROM listed_tickers other WHERE other.ticker = listed.ticker) AS listed_loads,
    min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
    first(piece[strpos(piece, ': ') + 2:] ORDER BY started_at DESC, load_id DESC, place) AS last_error
FROM pieces JOIN listed_tickers listed USING (load_id)
WHERE contains(piece, ': ') AND split_part(piece, ': ', 1) = ticker
GROUP BY ticker
