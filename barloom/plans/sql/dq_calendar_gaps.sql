SELECT bar.ticker, past.date AS prev_date, bar.date, (bar.date - past.date)::INT AS gap_days
FROM numbered_bars bar JOIN numbered_bars past ON past.ticker = bar.ticker AND past.bar_no = bar.bar_no - 1
WHERE bar.date - past.date > 5
