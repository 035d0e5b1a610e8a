SELECT DISTINCT group_name, ticker
FROM (
    SELECT group_name, unnest(tickers) AS ticker FROM universe_groups
    WHERE layer = 'local'
        OR layer = 'base' AND group_name NOT IN (SELECT group_name FROM universe_groups WHERE layer = 'local')
)
WHERE ticker IS NOT NULL
