SELECT * FROM (
    SELECT date, ticker, return_5d, return_21d, return_63d, return_252d,
        momentum_rank_5d, momentum_rank_21d, momentum_rank_63d, momentum_rank_252d,
        above_slow_ma::DOUBLE AS above_slow_ma, golden_cross::DOUBLE AS golden_cross,
        death_cross::DOUBLE AS death_cross, rsi, zscore, realized_vol, vol_percentile, volume_ratio,
        volume_spike::DOUBLE AS volume_spike, relative_return_21d, relative_return_63d
    FROM fct_returns JOIN moving_averages USING (date, ticker) JOIN rsi_zscore USING (date, ticker)
    JOIN realized_volatility USING (date, ticker) JOIN volume_stats USING (date, ticker)
)
WHERE list_count(list_value(*COLUMNS(* EXCLUDE (date, ticker)))) > 0
