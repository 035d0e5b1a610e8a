WITH months AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS bars,
        first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
        last(adj_close ORDER BY date) AS adj_close, try_cast(sum(bar.volume) AS BIGINT) AS volume,
        (count(*) FILTER (volume_spike))::INT AS volume_spikes
    FROM stg_prices bar JOIN volume_stats USING (date, ticker) GROUP BY ALL
)
SELECT months.* EXCLUDE (volume_spikes), months.adj_close / nullif(past.adj_close, 0) - 1 AS monthly_return,
    months.volume_spikes
FROM months LEFT JOIN months past
    ON past.ticker = months.ticker AND past.month_start + INTERVAL 1 MONTH = months.month_start
