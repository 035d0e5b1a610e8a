-- The price rows that the daily load appends.
SELECT bar.*, 'main_feed' AS _source, TIMESTAMP '2025-06-27 22:00:00' AS _loaded_at
FROM normalize_provider_bars bar JOIN load_plan USING (ticker)
WHERE mode = 'daily' AND date BETWEEN start_date AND end_date
