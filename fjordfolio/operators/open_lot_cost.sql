WITH r AS (SELECT date, avg(usdnok) AS u, avg(nokkrw) AS k FROM fx_rates GROUP BY date),
t AS (
    SELECT l.asset_name, l.strategy_name, l.strategy_details, l.date, l.amounts,
           CASE l.currency WHEN 'NOK' THEN price WHEN 'USD' THEN price * u
                WHEN 'KRW' THEN price / NULLIF(k, 0) END AS nok
    FROM ledger l ASOF LEFT JOIN r ON l.date >= r.date
),
s AS (
    SELECT *, coalesce(sum(-amounts) FILTER (amounts < 0) OVER p, 0) AS sold,
           sum(CASE WHEN amounts > 0 AND amounts <> 999999 THEN amounts ELSE 0 END)
               OVER (p ORDER BY date, nok NULLS LAST ROWS UNBOUNDED PRECEDING) AS until
    FROM t WINDOW p AS (PARTITION BY asset_name, strategy_name, strategy_details)
),
o AS (
    SELECT *, CASE WHEN amounts > 0 AND amounts <> 999999
                   THEN greatest(0, least(amounts, until - sold)) ELSE 0 END AS open
    FROM s
)
SELECT asset_name, strategy_name, strategy_details, CAST(sum(open) AS BIGINT) AS open_units,
       coalesce(sum(open * nok), 0) AS open_cost,
       CAST(coalesce(sum(open) FILTER (nok IS NULL), 0) AS BIGINT) AS unpriced_units,
       CAST(greatest(0, max(sold) - max(until)) AS BIGINT) AS oversold_units,
       coalesce(sum(nok) FILTER (amounts = 999999), 0) AS lump_paid
FROM o GROUP BY ALL
