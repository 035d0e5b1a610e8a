SELECT ticker, rule, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS bars,
    arg_max(value, date) AS last_value, max(bar_no) = max(bar_count) AS is_open
FROM (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, rule ORDER BY date) AS streak
    FROM flag_rules JOIN numbered_bars USING (date, ticker)
)
GROUP BY ticker, rule, streak
