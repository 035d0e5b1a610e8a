WITH writes AS (
    SELECT ticker, _loaded_at, count(*) AS written FROM raw_prices GROUP BY ALL
), traced AS (
    SELECT ticker, _loaded_at, written, first(load_id ORDER BY started_at, load_id) AS load_id
    FROM writes JOIN listed_tickers USING (ticker)
    WHERE started_at BETWEEN _loaded_at AND _loaded_at + INTERVAL 1 SECOND GROUP BY ALL
)
SELECT load_id, mode, status, rows_appended AS rows_logged, coalesce(sum(written), 0)::BIGINT AS rows_found,
    count(DISTINCT ticker) AS tickers_found,
    CASE rows_appended = rows_found WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unfinished' END AS verdict
FROM load_log LEFT JOIN traced USING (load_id) GROUP BY load_id, mode, status, rows_appended
