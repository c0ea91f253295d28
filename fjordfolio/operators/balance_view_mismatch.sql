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
),
ba AS (
    SELECT asset_name, bool_or(purchase_amounts = 999999) AS lump,
           CAST(sum(purchase_amounts) AS BIGINT) AS units, sum(purchase_sum) AS purchase_sum,
           avg(balance) AS avg_balance, bool_or(balance = 999999) AS marker,
           sum(balance) AS sum_balance
    FROM fact GROUP BY asset_name
),
bt AS (
    SELECT asset_name,
           CAST(CASE WHEN lump THEN 999999 ELSE units END AS BIGINT) AS purchase_amounts,
           purchase_sum,
           CASE WHEN lump THEN avg_balance WHEN marker THEN 999999.0 ELSE sum_balance END AS balance,
           CASE WHEN lump OR units = 0 THEN NULL ELSE purchase_sum / units END AS average_purchase_price
    FROM ba
),
byi AS (
    SELECT bt.asset_name, n.asset_id, n.main_group, n.sub_group, n.sector, n.region, n.sub_region,
           bt.purchase_amounts, bt.purchase_sum, bt.balance, bt.balance - bt.purchase_sum AS profit,
           CASE WHEN bt.purchase_amounts IS NULL OR bt.balance IS NULL OR bt.purchase_sum IS NULL THEN NULL
                WHEN bt.purchase_amounts = 0 OR abs(bt.balance) < 0.01 OR bt.purchase_sum = 0 THEN NULL
                ELSE (bt.balance - bt.purchase_sum) / bt.purchase_sum * 100 END AS profit_percentage,
           bt.average_purchase_price
    FROM bt LEFT JOIN inok n ON bt.asset_name = n.asset_name
),
sa AS (
    SELECT strategy_name, bool_or(purchase_amounts = 999999) AS lump,
           CAST(sum(purchase_amounts) AS BIGINT) AS units, sum(purchase_sum) AS purchase_sum,
           sum(balance) AS balance, sum(purchase_sum * purchase_amounts) AS weighted
    FROM fact GROUP BY strategy_name
),
bys AS (
    SELECT strategy_name,
           CAST(CASE WHEN lump THEN 999999 ELSE units END AS BIGINT) AS purchase_amounts,
           purchase_sum, balance, balance - purchase_sum AS profit,
           CASE WHEN (CASE WHEN lump THEN 999999 ELSE units END) = 0 OR balance IS NULL
                     OR purchase_sum IS NULL OR abs(balance) < 0.01 OR purchase_sum = 0 THEN NULL
                ELSE (balance - purchase_sum) / purchase_sum * 100 END AS profit_percentage,
           CASE WHEN lump OR units = 0 THEN NULL ELSE weighted / units END AS average_purchase_price
    FROM sa
),
ga AS (
    SELECT main_group AS asset_main_group, sum(purchase_sum) AS purchase_sum,
           sum(balance) AS balance, sum(profit) AS profit
    FROM byi GROUP BY main_group
),
byg AS (
    SELECT asset_main_group, purchase_sum, balance,
           balance / NULLIF(sum(balance) OVER (), 0) * 100 AS balance_percentage, profit,
           CASE WHEN purchase_sum IS NULL OR balance IS NULL OR purchase_sum = 0
                     OR abs(balance) < 0.01 THEN NULL
                ELSE (balance - purchase_sum) / purchase_sum * 100 END AS profit_percentage
    FROM ga
),
chk AS (
    SELECT 'Sum mismatch between balance views' AS error_message
    FROM (SELECT sum(balance) AS a FROM byi) a, (SELECT sum(balance) AS g FROM byg) g,
         (SELECT sum(balance) AS s FROM bys) s
    WHERE coalesce(abs(a - g) >= 0.01 OR abs(a - s) >= 0.01, false)
)
SELECT * FROM chk
