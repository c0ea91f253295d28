WITH d AS (
    SELECT date, count(*) AS n, count(*) FILTER (WHERE nokkrw IS NOT NULL AND nokkrw <> 0) AS krw_ok
    FROM fx_rates GROUP BY date
)
SELECT * FROM (
    SELECT CASE WHEN l.currency IS NULL OR l.currency NOT IN ('NOK', 'USD', 'KRW') THEN 'currency'
                WHEN l.currency IN ('USD', 'KRW') AND d.n IS NULL THEN 'no_rate'
                WHEN l.currency = 'KRW' AND d.krw_ok = 0 THEN 'zero_rate' END AS reason,
           l.date, l.asset_name, l.currency, l.price, l.amounts, l.strategy_name
    FROM ledger l LEFT JOIN d ON l.date = d.date
) WHERE reason IS NOT NULL
