-- The provider's bars up to today, each compared with the main feed's newest stored version.
SELECT bar.*, stored.content IS NULL AS is_new,
    stored.content IS DISTINCT FROM struct_pack(
        bar.open, bar.high, bar.low, bar.close, bar.adj_close, bar.volume, bar.dividend, bar.split_ratio) AS differs
FROM normalize_provider_bars bar
LEFT JOIN (SELECT * FROM newest_per_source WHERE _source = 'main_feed') stored USING (date, ticker)
WHERE date <= DATE '2025-06-27'
