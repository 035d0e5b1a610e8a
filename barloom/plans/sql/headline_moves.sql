WITH stories AS (
    SELECT ticker, min(item_no) AS item_no, title, publisher,
        count(*) OVER (PARTITION BY title, publisher, published) AS story_tickers,
        if(regexp_full_match(published, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ| \d\d:\d\d UTC)'),
            try_strptime(published, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M UTC']), NULL) AS published_at
    FROM parse_headlines GROUP BY ticker, title, publisher, published
), placed AS (
    SELECT *, (
        SELECT min(date) FROM stg_prices bar
        WHERE bar.ticker = stories.ticker
            AND timezone('UTC', timezone('America/New_York', date + TIME '18:00')) >= published_at
    ) AS date
    FROM stories
), fired AS (
    SELECT date, ticker, list(rule ORDER BY rule_no) AS rules FROM flag_rules GROUP BY ALL
)
SELECT placed.*, return_1d, volume_ratio, coalesce(rules, []) AS rules
FROM placed LEFT JOIN returns_multi_horizon USING (date, ticker) LEFT JOIN volume_stats USING (date, ticker)
LEFT JOIN fired USING (date, ticker)
