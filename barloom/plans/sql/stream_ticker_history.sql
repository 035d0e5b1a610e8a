WITH changes AS (
    SELECT ticker, _loaded_at AS valid_from, struct_pack(name, sector, industry, asset_type, groups) AS state
    FROM ticker_versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticker ORDER BY _loaded_at)
)
SELECT ticker, state.*, valid_from, lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from) AS valid_to
FROM changes
