SELECT date, ticker, count(*)::INT AS reason_count,
    list(CASE rule_no
        WHEN 1 THEN 'golden cross: fast MA crossed above slow MA today'
        WHEN 2 THEN 'death cross: fast MA crossed below slow MA today'
        WHEN 3 THEN printf('price z-score %+.1f vs its trailing window', value)
        WHEN 4 THEN coalesce(printf('volume %.1fx its prior average', volume_ratio), 'volume spike vs prior average')
        WHEN 5 THEN printf('21d momentum near top of universe (rank %.2f)', value)
        WHEN 6 THEN printf('21d momentum near bottom of universe (rank %.2f)', value)
        WHEN 7 THEN printf('realized vol in the %.0f%% percentile of its past year', 100 * value)
        WHEN 8 THEN printf('%+.1f%% vs sector benchmark over 21d', 100 * value)
    END ORDER BY rule_no) AS reasons
FROM flag_rules JOIN signals_wide USING (date, ticker) GROUP BY date, ticker
