WITH d AS (
    SELECT asset_name, strategy_name, strategy_details, date, CAST(sum(amounts) AS BIGINT) AS units_delta,
           count(*) AS n_trades
    FROM ledger WHERE amounts <> 999999 GROUP BY asset_name, strategy_name, strategy_details, date
)
SELECT asset_name, strategy_name, strategy_details, date, units_delta,
       CAST(sum(units_delta) OVER (PARTITION BY asset_name, strategy_name, strategy_details ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS units_held,
       n_trades
FROM d
