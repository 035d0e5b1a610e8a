SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar_no,
    count(*) OVER (PARTITION BY ticker) AS bar_count
FROM stg_prices
