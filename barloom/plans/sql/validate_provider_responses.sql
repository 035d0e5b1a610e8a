SELECT ticker,
    CASE
        WHEN error_message IS NOT NULL THEN 'fetch_error'
        WHEN coalesce(len(bars), 0) = 0 THEN 'empty'
        WHEN index_name NOT IN ('Date', 'Datetime', 'index') THEN 'no_date_index'
        WHEN ticker IN (SELECT ticker FROM response_cells WHERE date IS NULL) THEN 'bad_date'
        WHEN headers IS NULL OR NOT list_has_all(
            [label.field FOR label IN headers], ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'])
            THEN 'missing_column'
        WHEN ticker IN (SELECT ticker FROM response_cells WHERE volume IS DISTINCT FROM try_cast(volume AS BIGINT))
            THEN 'bad_volume'
        ELSE 'ok'
    END AS verdict,
    coalesce(len(bars), 0)::INT AS bar_count
FROM provider_responses
