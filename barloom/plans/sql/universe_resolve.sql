WITH tracked AS (
    SELECT ticker, list(group_name ORDER BY group_name) AS groups FROM group_members GROUP BY ticker
), base_lists AS (
    SELECT ticker, list(DISTINCT group_name ORDER BY group_name) AS names
    FROM (SELECT group_name, unnest(tickers) AS ticker FROM universe_groups WHERE layer = 'base') GROUP BY ticker
)
SELECT ticker, groups, coalesce(own.benchmark, base.benchmark, 'MKTWIDE') AS benchmark,
    coalesce(names, []) AS base_groups, coalesce(base.benchmark, 'MKTWIDE') AS base_benchmark
FROM tracked LEFT JOIN base_lists USING (ticker)
LEFT JOIN (SELECT * FROM universe_benchmarks WHERE layer = 'local') own USING (ticker)
LEFT JOIN (SELECT * FROM universe_benchmarks WHERE layer = 'base') base USING (ticker)
