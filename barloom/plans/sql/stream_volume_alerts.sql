SELECT date, ticker, volume, avg_volume_prior, volume_ratio, name, sector
FROM volume_stats LEFT JOIN stg_tickers USING (ticker) WHERE volume_spike
