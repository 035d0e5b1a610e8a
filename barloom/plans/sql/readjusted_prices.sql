WITH actions AS (
    SELECT date, ticker, coalesce(dividend, 0) AS dividend, coalesce(nullif(split_ratio, 0), 1) AS split_ratio
    FROM ordered_versions QUALIFY version_no = max(version_no) OVER (PARTITION BY date, ticker)
), steps AS (
    SELECT actions.date, actions.ticker, (1 - actions.dividend / earlier.close) / actions.split_ratio AS step
    FROM actions ASOF JOIN (SELECT * FROM stg_prices WHERE close > 0) earlier
        ON actions.ticker = earlier.ticker AND actions.date > earlier.date
    WHERE actions.date <= (SELECT max(date) FROM stg_prices bar WHERE bar.ticker = actions.ticker)
), factored AS (
    SELECT *, coalesce((
        SELECT product(step) FROM steps
        WHERE steps.ticker = bar.ticker AND steps.date > bar.date AND step > 0 AND isfinite(step)
    ), 1) AS factor
    FROM stg_prices bar
)
SELECT date, ticker, factor, open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low,
    close * factor AS adj_close, factored.adj_close AS stored_adj_close,
    abs(factored.adj_close - close * factor) > 0.001 * abs(close * factor) AS is_stale
FROM factored
