SELECT ticker, benchmark, count(*) AS observations,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT date, ticker, benchmark, return_1d AS y FROM mapped_returns)
JOIN (SELECT date, ticker AS benchmark, return_1d AS x FROM returns_multi_horizon) USING (date, benchmark)
WHERE ticker <> benchmark AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL HAVING count(*) >= 63
