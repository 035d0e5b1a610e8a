WITH covered AS (
    SELECT load_id, list(ticker) AS tickers FROM listed_tickers GROUP BY load_id
)
SELECT started_at::DATE AS load_date, mode, count(*) AS loads,
    count(*) FILTER (status = 'success') AS succeeded, count(*) FILTER (status = 'partial') AS partial,
    count(*) FILTER (status = 'error') AS errored, count(*) FILTER (status = 'running') AS running,
    sum(coalesce(rows_appended, 0))::BIGINT AS rows_appended,
    sum(coalesce(rows_unchanged, 0))::BIGINT AS rows_unchanged,
    sum(coalesce(tickers_failed, 0))::BIGINT AS tickers_failed,
    list_unique(flatten(list(coalesce(tickers, []))))::BIGINT AS distinct_tickers,
    max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM load_log LEFT JOIN covered USING (load_id) GROUP BY ALL
