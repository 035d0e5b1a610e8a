WITH trending AS (
    SELECT *, ['down', 'flat', 'up'][2 + sign(ma_fast - ma_slow)] AS trend
    FROM moving_averages WHERE ma_slow IS NOT NULL
), numbered AS (
    SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date, row_number() OVER (PARTITION BY ticker ORDER BY date)
        - row_number() OVER (PARTITION BY ticker, trend ORDER BY date) AS spell
    FROM trending
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, trend, count(*)::INT AS bars,
    arg_max(adj_close, date) / nullif(arg_min(adj_close, date), 0) - 1 AS spell_return,
    max(date) = max(last_date) AS is_open
FROM numbered GROUP BY ticker, trend, spell
