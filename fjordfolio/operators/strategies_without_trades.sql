SELECT DISTINCT name AS strategy_name FROM strategies
WHERE name IS NOT NULL AND name NOT IN (SELECT strategy_name FROM ledger WHERE strategy_name IS NOT NULL)
