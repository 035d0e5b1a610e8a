SELECT ticker, mode, last_date,
    if(mode = 'daily', coalesce(last_date + 1, DATE '2020-01-01'), DATE '2025-05-19') AS start_date,
    DATE '2025-06-27' AS end_date, start_date > end_date AS skipped
FROM (SELECT ticker, unnest(['daily', 'backfill']) AS mode FROM (SELECT DISTINCT ticker FROM group_members))
LEFT JOIN (SELECT ticker, max(date) AS last_date FROM raw_prices GROUP BY ticker) USING (ticker)
