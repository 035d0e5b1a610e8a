WITH quotes AS (
    SELECT date, ticker, max(close) FILTER (_source = 'main_feed') AS main_close,
        max(close) FILTER (_source = 'alt_feed') AS alt_close
    FROM newest_per_source WHERE close > 0 GROUP BY ALL
), spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM quotes WHERE alt_close > 0 GROUP BY ALL
)
SELECT ticker, first_date, last_date, count(main_close + alt_close) AS both_feeds,
    count(main_close) - both_feeds AS only_main, count(alt_close) - both_feeds AS only_alt,
    count(*) FILTER (abs(alt_close - main_close) / main_close > 0.005) AS mismatches,
    max(abs(alt_close - main_close) / main_close) AS max_gap
FROM quotes JOIN spans USING (ticker) WHERE date BETWEEN first_date AND last_date
GROUP BY ticker, first_date, last_date
