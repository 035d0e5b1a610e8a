WITH raw_prices AS (SELECT * FROM main.raw_prices WHERE _loaded_at <= TIMESTAMP '2025-04-01')
SELECT * FROM {{stg_prices}}
