SELECT * FROM (
SELECT 'ledger' AS "table", 'date' AS column, count(*) FILTER (WHERE date IS NULL) AS null_count FROM ledger
UNION ALL
SELECT 'ledger' AS "table", 'price' AS column, count(*) FILTER (WHERE price IS NULL) AS null_count FROM ledger
UNION ALL
SELECT 'ledger' AS "table", 'currency' AS column, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM ledger
UNION ALL
SELECT 'ledger' AS "table", 'amounts' AS column, count(*) FILTER (WHERE amounts IS NULL) AS null_count FROM ledger
UNION ALL
SELECT 'ledger' AS "table", 'strategy_name' AS column, count(*) FILTER (WHERE strategy_name IS NULL) AS null_count FROM ledger
UNION ALL
SELECT 'instruments' AS "table", 'main_group' AS column, count(*) FILTER (WHERE main_group IS NULL) AS null_count FROM instruments
UNION ALL
SELECT 'instruments' AS "table", 'price' AS column, count(*) FILTER (WHERE price IS NULL) AS null_count FROM instruments
UNION ALL
SELECT 'instruments' AS "table", 'currency' AS column, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM instruments
UNION ALL
SELECT 'instruments' AS "table", 'updated_at' AS column, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM instruments
UNION ALL
SELECT 'fx_rates' AS "table", 'date' AS column, count(*) FILTER (WHERE date IS NULL) AS null_count FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS "table", 'usdnok' AS column, count(*) FILTER (WHERE usdnok IS NULL) AS null_count FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS "table", 'nokkrw' AS column, count(*) FILTER (WHERE nokkrw IS NULL) AS null_count FROM fx_rates
) WHERE null_count > 0
