WITH sectors AS (
    SELECT date, coalesce(sector, '(none)') AS sector, count(*) AS tickers_observed, avg(above) AS pct_above_slow_ma,
        avg(positive) AS pct_positive_21d, avg(spike) AS pct_volume_spike
    FROM breadth_votes LEFT JOIN stg_tickers USING (ticker) GROUP BY ALL
)
SELECT sectors.*, sectors.pct_above_slow_ma - market.pct_above_slow_ma AS above_vs_market
FROM sectors JOIN fct_market_breadth market USING (date)
