SELECT 'asset_name' AS column, asset_name AS value, date, price, amounts FROM ledger
WHERE asset_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instruments i WHERE i.asset_name = ledger.asset_name)
UNION ALL
SELECT 'asset_id', asset_id, date, price, amounts FROM ledger
WHERE asset_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instruments i WHERE i.asset_id = ledger.asset_id)
UNION ALL
SELECT 'strategy_name', strategy_name, date, price, amounts FROM ledger
WHERE strategy_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM strategies s WHERE s.name = ledger.strategy_name)
