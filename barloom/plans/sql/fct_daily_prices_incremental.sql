WITH first_run AS (
    WITH raw_prices AS (SELECT * FROM main.raw_prices WHERE _loaded_at <= TIMESTAMP '2025-06-01')
    SELECT *, 1 AS run FROM {{stg_prices}}
), second_view AS (
    WITH raw_prices AS (SELECT * FROM main.raw_prices WHERE _loaded_at <= TIMESTAMP '2025-06-15')
    SELECT * FROM {{stg_prices}}
), two_runs AS (
    SELECT * FROM first_run UNION ALL
    SELECT *, 2 FROM second_view WHERE coalesce(date >= (SELECT max(date) - 7 FROM first_run), true)
), three_runs AS (
    SELECT * FROM two_runs UNION ALL
    SELECT *, 3 FROM stg_prices WHERE coalesce(date >= (SELECT max(date) - 7 FROM two_runs), true)
)
SELECT * EXCLUDE (run) FROM three_runs QUALIFY run = max(run) OVER (PARTITION BY date, ticker)
