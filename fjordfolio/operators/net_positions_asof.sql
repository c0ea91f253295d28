WITH rd AS (
    SELECT l.*, (SELECT max(f.date) FROM fx_rates f WHERE f.date <= l.date) AS rate_date FROM ledger l
),
txa AS (
    SELECT rd.date, rd.rate_date, rd.asset_name, rd.asset_id,
           CASE WHEN rd.currency = 'NOK' THEN rd.price
                WHEN rd.currency = 'USD' THEN rd.price * f.usdnok
                WHEN rd.currency = 'KRW' THEN rd.price / NULLIF(f.nokkrw, 0) END AS price,
           rd.currency AS original_currency, rd.amounts, rd.strategy_name, rd.strategy_details,
           rd.version AS transaction_version
    FROM rd LEFT JOIN fx_rates f ON f.date = rd.rate_date
),
g AS (
    SELECT asset_name, strategy_name, strategy_details,
           bool_or(amounts = 999999) AS lump, CAST(sum(amounts) AS BIGINT) AS units,
           sum(CASE WHEN amounts = 999999 THEN price ELSE price * amounts END) AS purchase_sum
    FROM txa GROUP BY asset_name, strategy_name, strategy_details
),
pos AS (
    SELECT g.asset_name, i.asset_id, g.strategy_name, g.strategy_details,
           CAST(CASE WHEN lump THEN 999999 ELSE units END AS BIGINT) AS purchase_amounts,
           purchase_sum,
           CASE WHEN lump OR units = 0 THEN NULL ELSE purchase_sum / units END AS average_purchase_price
    FROM g LEFT JOIN instruments i ON g.asset_name = i.asset_name
)
SELECT * FROM pos
