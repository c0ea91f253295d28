WITH req AS (SELECT DISTINCT asset_id AS symbol, date FROM ledger WHERE asset_id IS NOT NULL),
cd AS (
    SELECT r.symbol, r.date, (SELECT max(c.date) FROM daily_closes c
                              WHERE c.symbol = r.symbol AND c.close IS NOT NULL AND c.date <= r.date) AS close_date
    FROM req r
)
SELECT cd.symbol, cd.date, cd.close_date, c.close
FROM cd LEFT JOIN daily_closes c ON c.symbol = cd.symbol AND c.date = cd.close_date AND c.close IS NOT NULL
