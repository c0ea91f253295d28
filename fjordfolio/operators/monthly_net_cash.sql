WITH tx AS (
    SELECT l.date, l.asset_name, l.asset_id,
           CASE WHEN l.currency = 'NOK' THEN l.price
                WHEN l.currency = 'USD' THEN l.price * f.usdnok
                WHEN l.currency = 'KRW' THEN l.price / NULLIF(f.nokkrw, 0) END AS price,
           l.currency AS original_currency, l.amounts, l.strategy_name, l.strategy_details,
           l.version AS transaction_version
    FROM ledger l LEFT JOIN fx_rates f ON l.date = f.date
)
SELECT strategy_name, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(CASE WHEN amounts = 999999 THEN price ELSE price * amounts END) AS net_nok,
       count(*) AS n_trades, count(*) FILTER (WHERE price IS NULL) AS n_unpriced,
       count(*) FILTER (WHERE amounts < 0) AS n_sales
FROM tx GROUP BY strategy_name, month
