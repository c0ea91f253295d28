SELECT name AS strategy_name FROM strategies
