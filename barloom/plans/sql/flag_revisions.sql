WITH earlier AS (
    WITH raw_prices AS (SELECT * FROM main.raw_prices WHERE _loaded_at <= TIMESTAMP '2025-04-01')
    SELECT * FROM {{tested_rules}}
)
SELECT date, ticker, rule, if(later.fires, 'gained', 'lost') AS change,
    earlier.value AS value_then, later.value AS value_now
FROM earlier FULL JOIN tested_rules later USING (date, ticker, rule)
WHERE date < DATE '2025-04-01' AND coalesce(earlier.fires, false) <> coalesce(later.fires, false)
