WITH tx AS (
    SELECT l.date, l.asset_name, l.asset_id,
           CASE WHEN l.currency = 'NOK' THEN l.price
                WHEN l.currency = 'USD' THEN l.price * f.usdnok
                WHEN l.currency = 'KRW' THEN l.price / NULLIF(f.nokkrw, 0) END AS price,
           l.currency AS original_currency, l.amounts, l.strategy_name, l.strategy_details,
           l.version AS transaction_version
    FROM ledger l LEFT JOIN fx_rates f ON l.date = f.date
),
inok AS (
    SELECT i.asset_name, i.asset_id, i.main_group, i.sub_group, i.sector, i.region, i.sub_region,
           CASE WHEN i.currency = 'NOK' THEN i.price
                WHEN i.currency = 'USD' THEN i.price * r.usdnok
                WHEN i.currency = 'KRW' THEN i.price / NULLIF(r.nokkrw, 0) END AS price,
           i.currency AS original_currency, i.updated_at
    FROM instruments i
    LEFT JOIN (SELECT * FROM fx_rates WHERE date = (SELECT max(date) FROM fx_rates)) r ON TRUE
),
g AS (
    SELECT asset_name, strategy_name, strategy_details,
           bool_or(amounts = 999999) AS lump, CAST(sum(amounts) AS BIGINT) AS units,
           sum(CASE WHEN amounts = 999999 THEN price ELSE price * amounts END) AS purchase_sum
    FROM tx GROUP BY asset_name, strategy_name, strategy_details
),
pos AS (
    SELECT g.asset_name, i.asset_id, g.strategy_name, g.strategy_details,
           CAST(CASE WHEN lump THEN 999999 ELSE units END AS BIGINT) AS purchase_amounts,
           purchase_sum,
           CASE WHEN lump OR units = 0 THEN NULL ELSE purchase_sum / units END AS average_purchase_price
    FROM g LEFT JOIN instruments i ON g.asset_name = i.asset_name
),
fact AS (
    SELECT p.asset_name, p.asset_id, p.strategy_name, p.strategy_details, p.purchase_amounts,
           p.purchase_sum,
           CASE WHEN p.purchase_amounts = 999999 THEN n.price ELSE n.price * p.purchase_amounts END
               AS balance
    FROM pos p LEFT JOIN inok n ON p.asset_name = n.asset_name
)
SELECT asset_name, asset_id, strategy_name, strategy_details, purchase_sum, balance,
       balance - purchase_sum AS profit,
       (balance - purchase_sum) / NULLIF(purchase_sum, 0) * 100 AS profit_percentage
FROM fact WHERE purchase_amounts = 999999
