SELECT date, ticker, open, high, low, close, adj_close, try_cast(volume AS BIGINT) AS volume, dividend, split_ratio
FROM response_cells JOIN validate_provider_responses USING (ticker) WHERE verdict = 'ok'
