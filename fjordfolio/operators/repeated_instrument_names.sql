SELECT asset_name, count(*) AS n, count(DISTINCT price) AS n_prices FROM instruments
WHERE asset_name IS NOT NULL GROUP BY asset_name HAVING count(*) > 1
