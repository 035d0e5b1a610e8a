SELECT date AS as_of, ticker, row_number() OVER (PARTITION BY date ORDER BY reason_count DESC, ticker)::INT AS position,
    reason_count, count(*) OVER (PARTITION BY date) AS flagged_total, return_5d, return_21d, momentum_rank_21d,
    zscore, rsi, realized_vol, vol_percentile, volume_ratio, relative_return_21d
FROM flag_reasons JOIN signals_wide USING (date, ticker) QUALIFY position <= 15
