SELECT * EXCLUDE (tickers) FROM digest_archive QUALIFY as_of = max(as_of) OVER ()
