SELECT * FROM (
    SELECT bar.ticker, bar.date, past.date AS prev_date, bar.dividend, bar.split_ratio,
        (past.adj_close / past.close) / (bar.adj_close / bar.close) AS observed_step,
        (1 - bar.dividend / past.close) / bar.split_ratio AS expected_step,
        if(bar.dividend = 0 AND bar.split_ratio = 1, 'unexplained_step', 'action_not_applied') AS cause
    FROM numbered_bars bar JOIN numbered_bars past ON past.ticker = bar.ticker AND past.bar_no = bar.bar_no - 1
    WHERE least(bar.close, bar.adj_close, past.close, past.adj_close) > 0
)
WHERE abs(observed_step - expected_step) > 0.001
