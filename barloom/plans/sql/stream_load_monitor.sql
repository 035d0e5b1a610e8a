SELECT _loaded_at::DATE AS load_date, _source, count(*) AS versions,
    count(*) FILTER (date < _loaded_at::DATE - 7) AS late_rows,
    count(*) FILTER (date > _loaded_at::DATE) AS future_rows,
    count(*) FILTER (close IS NULL OR adj_close IS NULL) AS empty_rows,
    count(*) FILTER (least(open, high, low, close, adj_close, volume) < 0) AS negative_rows,
    max(_loaded_at) AS last_loaded_at
FROM price_versions GROUP BY ALL
