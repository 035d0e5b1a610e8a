SELECT * FROM fct_market_breadth
