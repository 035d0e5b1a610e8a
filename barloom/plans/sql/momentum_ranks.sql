SELECT date, ticker,
    if(return_5d IS NULL, NULL, percent_rank() OVER (PARTITION BY date, return_5d IS NULL ORDER BY return_5d))
        AS momentum_rank_5d,
    if(return_21d IS NULL, NULL, percent_rank() OVER (PARTITION BY date, return_21d IS NULL ORDER BY return_21d))
        AS momentum_rank_21d,
    if(return_63d IS NULL, NULL, percent_rank() OVER (PARTITION BY date, return_63d IS NULL ORDER BY return_63d))
        AS momentum_rank_63d,
    if(return_252d IS NULL, NULL, percent_rank() OVER (PARTITION BY date, return_252d IS NULL ORDER BY return_252d))
        AS momentum_rank_252d
FROM returns_multi_horizon
