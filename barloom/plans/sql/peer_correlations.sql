-- The correlation of every two eligible tickers with the same benchmark.
WITH mapped AS (SELECT * FROM recent_series JOIN sector_etf_map USING (ticker))
SELECT own.ticker, other.ticker AS peer, benchmark, corr(own.value, other.value) AS correlation
FROM mapped own JOIN mapped other USING (benchmark, date) WHERE own.ticker <> other.ticker GROUP BY ALL
