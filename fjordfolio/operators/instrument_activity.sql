SELECT asset_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_trades,
       count(*) FILTER (WHERE amounts < 0) AS n_sales, count(DISTINCT strategy_name) AS n_strategies,
       coalesce(bool_or(amounts = 999999), false) AS lump,
       CAST(sum(amounts) FILTER (WHERE amounts <> 999999) AS BIGINT) AS net_units
FROM ledger GROUP BY asset_name
