SELECT ticker, _source, _loaded_at, count(*) AS restatements, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (close IS DISTINCT FROM previous.close) AS close_changes,
    count(*) FILTER (adj_close IS DISTINCT FROM previous.adj_close) AS adj_close_changes,
    count(*) FILTER (volume IS DISTINCT FROM previous.volume) AS volume_changes,
    max(abs((adj_close - previous.adj_close) / nullif(previous.adj_close, 0))) AS max_adj_shift
FROM changed_versions WHERE previous IS NOT NULL GROUP BY ALL
