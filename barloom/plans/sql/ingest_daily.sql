WITH outcomes AS (
    SELECT ticker, start_date,
        CASE WHEN skipped THEN 'skipped' WHEN verdict NOT IN ('ok', 'empty') THEN 'failed' ELSE 'processed' END
            AS outcome
    FROM load_plan LEFT JOIN validate_provider_responses USING (ticker) WHERE mode = 'daily'
)
SELECT *, (SELECT count(*) FROM daily_price_versions bar WHERE bar.ticker = outcomes.ticker) AS rows_appended,
    outcome = 'processed' AND ticker IN (SELECT ticker FROM ticker_version_sync) AS metadata_appended,
    if(bool_or(outcome = 'failed') OVER (), 'partial', 'success') AS load_status
FROM outcomes
