WITH req AS (SELECT DISTINCT asset_id AS symbol, date FROM ledger WHERE asset_id IS NOT NULL)
SELECT r.symbol, r.date, c.close, c.symbol IS NOT NULL AS found
FROM req r LEFT JOIN daily_closes c ON c.symbol = r.symbol AND c.date = r.date
