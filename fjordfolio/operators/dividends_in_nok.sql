WITH r AS (SELECT date, avg(usdnok) AS u, avg(nokkrw) AS k FROM fx_rates GROUP BY date),
d AS (
    SELECT p.asset_name, p.strategy_name,
           CASE p.currency WHEN 'NOK' THEN amount WHEN 'USD' THEN amount * u
                WHEN 'KRW' THEN amount / NULLIF(k, 0) END AS nok
    FROM dividends p ASOF LEFT JOIN r ON p.date >= r.date
)
SELECT asset_name, strategy_name, sum(nok) AS income_nok, count(*) AS n_payments,
       count(*) FILTER (nok IS NULL) AS n_unconverted
FROM d GROUP BY ALL
