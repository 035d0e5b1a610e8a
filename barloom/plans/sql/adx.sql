WITH RECURSIVE adjusted AS (
    SELECT date, ticker, adj_close, high * (adj_close / close) AS top, low * (adj_close / close) AS bottom
    FROM stg_prices WHERE high IS NOT NULL AND low IS NOT NULL AND close > 0
), moves AS MATERIALIZED (
    SELECT date, ticker, row_number() OVER series AS bar_no,
        top - lag(top) OVER series AS up, lag(bottom) OVER series - bottom AS down,
        if(up > greatest(down, 0), up, 0) AS plus, if(down > greatest(up, 0), down, 0) AS minus,
        greatest(top - bottom, abs(top - lag(adj_close) OVER series), abs(bottom - lag(adj_close) OVER series)) AS span
    FROM adjusted WINDOW series AS (PARTITION BY ticker ORDER BY date)
), smoothed (ticker, bar_no, ups, downs, spans) AS (
    SELECT ticker, 15::BIGINT, avg(plus), avg(minus), avg(span) FROM moves WHERE bar_no BETWEEN 2 AND 15 GROUP BY ticker
    UNION ALL
    SELECT moves.ticker, moves.bar_no, (13 * ups + plus) / 14, (13 * downs + minus) / 14, (13 * spans + span) / 14
    FROM smoothed JOIN moves ON moves.ticker = smoothed.ticker AND moves.bar_no = smoothed.bar_no + 1
), indicators AS MATERIALIZED (
    SELECT ticker, bar_no, if(spans = 0, 0, 100 * ups / spans) AS plus_di,
        if(spans = 0, 0, 100 * downs / spans) AS minus_di,
        if(plus_di + minus_di = 0, 0, 100 * abs(plus_di - minus_di) / (plus_di + minus_di)) AS spread
    FROM smoothed
), strength (ticker, bar_no, average) AS (
    SELECT ticker, 28::BIGINT, avg(spread) FROM indicators WHERE bar_no <= 28 GROUP BY ticker
    UNION ALL
    SELECT indicators.ticker, indicators.bar_no, (13 * average + spread) / 14
    FROM strength JOIN indicators ON indicators.ticker = strength.ticker AND indicators.bar_no = strength.bar_no + 1
)
SELECT date, ticker, plus_di, minus_di, average AS adx
FROM moves LEFT JOIN indicators USING (ticker, bar_no) LEFT JOIN strength USING (ticker, bar_no)
