SELECT date, ticker, volume, if(list_count(prior) = 20, list_sum(prior)::DOUBLE / 20, NULL) AS avg_volume_prior,
    volume / nullif(avg_volume_prior, 0) AS volume_ratio, volume >= 2 * avg_volume_prior AS volume_spike
FROM (
    SELECT *, list_reverse(list(volume) OVER (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING))[2:] AS prior
    FROM stg_prices
)
