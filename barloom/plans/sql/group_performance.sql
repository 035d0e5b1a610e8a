WITH plausible AS (
    SELECT date, ticker, return_1d FROM returns_multi_horizon WHERE return_1d > -0.8 AND return_1d < 4
), days AS (
    SELECT group_name, date, count(*) AS members_observed, avg(return_1d) AS basket_return,
        first(ticker ORDER BY abs(return_1d) DESC, ticker) AS top_mover
    FROM group_members JOIN plausible USING (ticker) GROUP BY ALL
), levels AS (
    SELECT days.*, 100 * product(1 + basket_return) OVER so_far AS level,
        100 * product(1 + coalesce(return_1d, 0)) OVER so_far AS market_level
    FROM days LEFT JOIN plausible ON days.date = plausible.date AND ticker = 'MKTWIDE'
    WINDOW so_far AS (PARTITION BY group_name ORDER BY days.date)
)
SELECT * EXCLUDE (market_level),
    greatest(100, max(level) OVER (PARTITION BY group_name ORDER BY date)) AS peak_level, market_level
FROM levels
