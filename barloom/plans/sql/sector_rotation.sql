WITH ranked AS (
    SELECT date AS month_end, sector, count(*) AS tickers, median(return_21d) AS median_return_21d,
        rank() OVER (PARTITION BY date ORDER BY median(return_21d) DESC)::INT AS sector_rank
    FROM returns_multi_horizon JOIN stg_tickers USING (ticker)
    WHERE return_21d IS NOT NULL AND sector IS NOT NULL
        AND date IN (SELECT max(date) FROM stg_prices GROUP BY date_trunc('month', date))
    GROUP BY date, sector
)
SELECT ranked.*, past.sector_rank - ranked.sector_rank AS rank_change
FROM ranked LEFT JOIN ranked past
    ON past.sector = ranked.sector AND date_diff('month', past.month_end, ranked.month_end) = 1
