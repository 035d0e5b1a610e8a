WITH calendar AS (
    SELECT date, bar_no AS day_no, bar_count AS days FROM numbered_bars WHERE ticker = 'MKTWIDE'
), starts AS (
    SELECT ticker, min(date) AS first_date FROM stg_prices SEMI JOIN group_members USING (ticker) GROUP BY ticker
), missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM (SELECT * FROM starts JOIN calendar ON date > first_date) ANTI JOIN stg_prices USING (date, ticker)
)
SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*)::INT AS missing_days,
    max(day_no) = max(days) AS at_end
FROM missing GROUP BY ticker, run
