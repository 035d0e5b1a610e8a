SELECT date, ticker, above_slow_ma::INT AS above, (return_21d > 0)::INT AS positive, volume_spike::INT AS spike
FROM moving_averages JOIN returns_multi_horizon USING (date, ticker) JOIN volume_stats USING (date, ticker)
