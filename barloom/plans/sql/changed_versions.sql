-- The versions that differ from the one before of the same bar and source.
SELECT *, lag(content) OVER (PARTITION BY date, ticker, _source ORDER BY version_no) AS previous
FROM ordered_versions QUALIFY content IS DISTINCT FROM previous
