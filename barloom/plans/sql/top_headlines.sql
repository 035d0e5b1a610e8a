SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY item_no)::INT AS position,
    item_no, title, publisher, published
FROM parse_headlines QUALIFY position <= 5
