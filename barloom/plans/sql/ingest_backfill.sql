SELECT * EXCLUDE (is_new, differs), 'main_feed' AS _source, TIMESTAMP '2025-06-27 22:00:00' AS _loaded_at
FROM judged_provider_bars
WHERE differs AND date >= DATE '2025-05-19' AND ticker IN (SELECT ticker FROM group_members)
