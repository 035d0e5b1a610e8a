WITH RECURSIVE moves AS MATERIALIZED (
    SELECT date, ticker, bar_no, adj_close - lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS change
    FROM numbered_bars
), smoothed (ticker, bar_no, avg_gain, avg_loss) AS (
    SELECT ticker, 15::BIGINT, avg(greatest(change, 0)), avg(greatest(-change, 0))
    FROM moves WHERE bar_no BETWEEN 2 AND 15 GROUP BY ticker
    UNION ALL
    SELECT moves.ticker, moves.bar_no, (13 * avg_gain + greatest(change, 0)) / 14,
        (13 * avg_loss + greatest(-change, 0)) / 14
    FROM smoothed JOIN moves ON moves.ticker = smoothed.ticker AND moves.bar_no = smoothed.bar_no + 1
)
SELECT date, ticker, avg_gain, avg_loss, if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS wilder_rsi
FROM moves LEFT JOIN smoothed USING (ticker, bar_no)
