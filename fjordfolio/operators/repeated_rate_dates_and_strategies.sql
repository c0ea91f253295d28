SELECT 'fx_rates' AS "table", 'date' AS column, strftime(date, '%Y-%m-%d') AS value, count(*) AS n
FROM fx_rates WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
UNION ALL
SELECT 'strategies', 'name', name, count(*) FROM strategies WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
