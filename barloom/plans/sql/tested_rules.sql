-- Every rule on every bar that has its signal, and whether it fires.
SELECT date, ticker, rule_no, rule, value,
    coalesce(value <= at_most, false) OR coalesce(value >= at_least, false) AS fires
FROM fct_daily_signals JOIN (VALUES
    (1, 'golden_cross', 'golden_cross', NULL, 1e0),
    (2, 'death_cross', 'death_cross', NULL, 1e0),
    (3, 'zscore', 'zscore', -1.5e0, 1.5e0),
    (4, 'volume_spike', 'volume_spike', NULL, 1e0),
    (5, 'momentum_top', 'momentum_rank_21d', NULL, 0.9e0),
    (6, 'momentum_bottom', 'momentum_rank_21d', 1 - 0.9e0, NULL),
    (7, 'high_volatility', 'vol_percentile', NULL, 0.9e0),
    (8, 'relative_move', 'relative_return_21d', -0.05e0, 0.05e0)
) rules (rule_no, rule, signal_name, at_most, at_least) USING (signal_name)
