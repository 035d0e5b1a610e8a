SELECT ticker, peer, benchmark,
    row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)::INT AS position, correlation
FROM peer_correlations QUALIFY position <= 5
