SELECT ticker, verdict, count(*) FILTER (is_new) AS rows_new,
    count(*) FILTER (differs AND NOT is_new) AS rows_restated, count(*) FILTER (NOT differs) AS rows_unchanged
FROM validate_provider_responses LEFT JOIN judged_provider_bars USING (ticker) GROUP BY ALL
