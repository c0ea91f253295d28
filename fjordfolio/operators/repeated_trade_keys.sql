SELECT date, asset_name, price, amounts, count(*) AS n FROM ledger
GROUP BY date, asset_name, price, amounts HAVING count(*) > 1
