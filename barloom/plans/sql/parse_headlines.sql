WITH items AS (
    SELECT ticker, item_no, try_cast(payload AS JSON) AS item,
        coalesce(json_type(item, '$.content') = 'OBJECT', false) AS nested
    FROM news_items
), fields AS (
    SELECT *, item -> if(nested, '$.content.title', '$.title') AS title,
        item -> if(nested, '$.content.provider.displayName', '$.publisher') AS publisher,
        item -> if(nested, '$.content.pubDate', '$.providerPublishTime') AS moment
    FROM items
)
SELECT ticker, item_no, title ->> '$' AS title,
    if(json_type(publisher) = 'VARCHAR', publisher ->> '$', NULL) AS publisher,
    CASE
        WHEN nested AND json_type(moment) = 'VARCHAR' THEN moment ->> '$'
        WHEN NOT nested AND json_type(moment) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try(strftime(make_timestamp(floor(moment::DOUBLE)::BIGINT * 1000000), '%Y-%m-%d %H:%M UTC'))
    END AS published
FROM fields WHERE json_type(fields.title) = 'VARCHAR' AND (fields.title ->> '$') <> ''
