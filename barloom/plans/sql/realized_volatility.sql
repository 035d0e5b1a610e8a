WITH quotients AS (
    SELECT date, ticker, adj_close / nullif(lag(adj_close) OVER (PARTITION BY ticker ORDER BY date), 0) AS quotient
    FROM stg_prices
), recent AS (
    SELECT date, ticker, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar_no,
        list(quotient) FILTER (quotient > 0) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS usable
    FROM quotients
), vols AS (
    SELECT *, if(len(usable) = 20, list_stddev_samp([ln(q) FOR q IN usable]) * sqrt(252), NULL) AS realized_vol
    FROM recent
)
SELECT bar.date, bar.ticker, bar.realized_vol,
    if(count(past.realized_vol) = 252, avg((past.realized_vol <= bar.realized_vol + 1e-12)::INT), NULL)
        AS vol_percentile
FROM vols bar JOIN vols past ON past.ticker = bar.ticker AND bar.bar_no - past.bar_no BETWEEN 0 AND 251
GROUP BY bar.date, bar.ticker, bar.realized_vol
