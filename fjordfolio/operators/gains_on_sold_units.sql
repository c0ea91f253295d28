WITH r AS (SELECT date, avg(usdnok) AS u, avg(nokkrw) AS k FROM fx_rates GROUP BY date),
t AS (
    SELECT l.asset_name AS a, l.strategy_name AS s, l.strategy_details AS d, l.date, l.amounts,
           CASE l.currency WHEN 'NOK' THEN price WHEN 'USD' THEN price * u
                WHEN 'KRW' THEN price / NULLIF(k, 0) END AS nok
    FROM ledger l ASOF LEFT JOIN r ON l.date >= r.date
    WHERE l.amounts NOT IN (0, 999999)
),
n AS (
    SELECT *, sum(abs(amounts)) OVER (PARTITION BY a, s, d, amounts < 0 ORDER BY date, nok NULLS LAST
                                      ROWS UNBOUNDED PRECEDING) AS until
    FROM t
),
m AS (
    SELECT x.a, x.s, x.d, year(x.date) AS year, x.nok AS sold, b.nok AS bought,
           least(x.until, b.until) - greatest(x.until + x.amounts, b.until - b.amounts) AS units
    FROM n x JOIN n b ON x.amounts < 0 AND b.amounts > 0 AND x.a IS NOT DISTINCT FROM b.a
        AND x.s IS NOT DISTINCT FROM b.s AND x.d IS NOT DISTINCT FROM b.d
        AND x.until > b.until - b.amounts AND b.until > x.until + x.amounts
    WHERE x.nok IS NOT NULL AND b.nok IS NOT NULL
),
g AS (SELECT a, s, d, year, sum(units) AS units, sum(units * sold) AS proceeds, sum(units * bought) AS cost
      FROM m GROUP BY ALL),
y AS (SELECT a, s, d, year(date) AS year, sum(-amounts) AS sold_units FROM t WHERE amounts < 0 GROUP BY ALL)
SELECT y.a AS asset_name, y.s AS strategy_name, y.d AS strategy_details, CAST(y.year AS INTEGER) AS year,
       CAST(sold_units AS BIGINT) AS sold_units, CAST(coalesce(units, 0) AS BIGINT) AS matched_units,
       coalesce(proceeds, 0) AS proceeds, coalesce(cost, 0) AS cost, coalesce(proceeds - cost, 0) AS gain
FROM y LEFT JOIN g ON y.a IS NOT DISTINCT FROM g.a AND y.s IS NOT DISTINCT FROM g.s
    AND y.d IS NOT DISTINCT FROM g.d AND y.year = g.year
