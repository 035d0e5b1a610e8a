SELECT returns.*, coalesce(benchmark, 'MKTWIDE') AS benchmark
FROM returns_multi_horizon returns LEFT JOIN sector_etf_map USING (ticker)
