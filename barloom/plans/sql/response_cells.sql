-- Every bar of every response, with its cells by name.
SELECT ticker,
    if(regexp_matches(bar.stamp, '^\d{4}-\d\d-\d\d') AND bar.stamp >= '0001', try_cast(bar.stamp[:10] AS DATE), NULL)
        AS date,
    nullif(bar.cells[list_position(fields, 'Open')], 'NaN') AS open,
    nullif(bar.cells[list_position(fields, 'High')], 'NaN') AS high,
    nullif(bar.cells[list_position(fields, 'Low')], 'NaN') AS low,
    nullif(bar.cells[list_position(fields, 'Close')], 'NaN') AS close,
    nullif(bar.cells[list_position(fields, 'Adj Close')], 'NaN') AS adj_close,
    nullif(bar.cells[list_position(fields, 'Volume')], 'NaN') AS volume,
    nullif(bar.cells[list_position(fields, 'Dividends')], 'NaN') AS dividend,
    nullif(bar.cells[list_position(fields, 'Stock Splits')], 'NaN') AS split_ratio
FROM (SELECT ticker, [label.field FOR label IN headers] AS fields, unnest(bars) AS bar FROM provider_responses)
