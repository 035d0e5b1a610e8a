SELECT own.date, own.ticker, own.benchmark,
    own.return_21d - fund.return_21d AS relative_return_21d,
    own.return_63d - fund.return_63d AS relative_return_63d
FROM mapped_returns own LEFT JOIN returns_multi_horizon fund ON (fund.date, fund.ticker) = (own.date, own.benchmark)
