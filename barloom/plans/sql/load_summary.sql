-- A daily load asks only for dates that are not stored yet, so none of its rows is unchanged.
SELECT count(*) AS tickers_total, count(*) FILTER (outcome = 'processed') AS tickers_processed,
    count(*) FILTER (outcome = 'skipped') AS tickers_skipped, count(*) FILTER (outcome = 'failed') AS tickers_failed,
    coalesce(sum(rows_appended), 0)::BIGINT AS rows_appended, 0::BIGINT AS rows_unchanged,
    coalesce(max(load_status), 'success') AS status
FROM ingest_daily
