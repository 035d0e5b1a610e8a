SELECT ticker, date, bar.adj_close, bar_count, return_21d, return_252d, ma_fast, ma_slow, rsi, zscore,
    realized_vol, vol_percentile, volume_ratio
FROM numbered_bars bar JOIN returns_multi_horizon USING (date, ticker) JOIN moving_averages USING (date, ticker)
JOIN rsi_zscore USING (date, ticker) JOIN realized_volatility USING (date, ticker)
JOIN volume_stats USING (date, ticker)
WHERE bar_no = bar_count
