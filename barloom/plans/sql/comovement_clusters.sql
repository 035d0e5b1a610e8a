WITH RECURSIVE linked AS (
    SELECT ticker, peer FROM peer_correlations WHERE correlation >= 0.8
), reached (ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM recent_series
    UNION
    SELECT reached.ticker, peer FROM reached JOIN linked ON linked.ticker = other
)
SELECT ticker, min(other) AS cluster, count(*) AS cluster_size,
    (SELECT count(*) FROM linked WHERE linked.ticker = reached.ticker) AS links
FROM reached GROUP BY ticker
