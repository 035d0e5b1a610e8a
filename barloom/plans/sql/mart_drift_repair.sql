SELECT * FROM (
    SELECT date, ticker,
        CASE
            WHEN mart.close IS NULL THEN 'missing'
            WHEN bar.close IS NULL THEN 'vanished'
            WHEN (mart.open, mart.high, mart.low, mart.close, mart.adj_close, mart.volume, mart.dividend,
                    mart.split_ratio) IS DISTINCT FROM
                (bar.open, bar.high, bar.low, bar.close, bar.adj_close, bar.volume, bar.dividend, bar.split_ratio)
                THEN 'stale'
            WHEN mart._source <> bar._source OR mart._loaded_at <> bar._loaded_at THEN 'provenance'
        END AS drift,
        mart.adj_close AS mart_adj_close, bar.adj_close AS current_adj_close
    FROM fct_daily_prices_incremental mart FULL JOIN stg_prices bar USING (date, ticker)
)
WHERE drift IS NOT NULL
