WITH tx AS (
    SELECT l.date, l.asset_name, l.asset_id,
           CASE WHEN l.currency = 'NOK' THEN l.price
                WHEN l.currency = 'USD' THEN l.price * f.usdnok
                WHEN l.currency = 'KRW' THEN l.price / NULLIF(f.nokkrw, 0) END AS price,
           l.currency AS original_currency, l.amounts, l.strategy_name, l.strategy_details,
           l.version AS transaction_version
    FROM ledger l LEFT JOIN fx_rates f ON l.date = f.date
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
)
SELECT asset_name, asset_id, strategy_name, strategy_details, purchase_sum, -purchase_sum AS realized_profit FROM pos WHERE purchase_amounts = 0
