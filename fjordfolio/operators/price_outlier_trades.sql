WITH r AS (
    SELECT * FROM ledger WHERE asset_name IS NOT NULL AND price > 0 AND amounts <> 999999
),
m AS (
    SELECT asset_name, currency, quantile_disc(price, 0.5) AS median_price FROM r GROUP BY asset_name, currency
)
SELECT r.date, r.asset_name, r.currency, r.price, r.amounts, r.strategy_name, m.median_price,
       r.price / m.median_price AS ratio
FROM r JOIN m ON r.asset_name = m.asset_name AND r.currency = m.currency
WHERE r.price > 10 * m.median_price OR r.price < m.median_price / 10
