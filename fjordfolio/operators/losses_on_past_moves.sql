WITH rates AS (SELECT date, avg(usdnok) AS usdnok, avg(nokkrw) AS nokkrw FROM fx_rates WHERE date IS NOT NULL GROUP BY date),
listing AS (
    SELECT asset_name, asset_id, currency FROM instruments WHERE asset_name IS NOT NULL AND asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY updated_at DESC, asset_id, currency) = 1
),
good AS (SELECT symbol, date, min(close) AS close FROM daily_closes WHERE close > 0 GROUP BY ALL HAVING min(close) = max(close)),
days AS (SELECT date AS day, lag(date) OVER (ORDER BY date) AS before FROM rates),
priced AS (
    SELECT a.asset_name, a.day, a.currency, g.close
    FROM (SELECT * FROM listing, days) a ASOF JOIN good g ON a.asset_id = g.symbol AND a.day >= g.date
),
nok_close AS (
    SELECT p.asset_name, p.day, CASE p.currency WHEN 'NOK' THEN close WHEN 'USD' THEN close * usdnok WHEN 'KRW' THEN close / nullif(nokkrw, 0) END AS nok
    FROM priced p ASOF LEFT JOIN rates r ON p.day >= r.date
),
held AS (
    SELECT strategy_name, asset_name, sum(amounts) AS units FROM ledger
    WHERE asset_name IS NOT NULL AND amounts <> 999999 AND date <= (SELECT max(date) FROM rates) GROUP BY ALL
),
worth AS (
    SELECT strategy_name, h.asset_name, coalesce(units * nok, 0) AS value
    FROM held h LEFT JOIN nok_close c ON c.asset_name = h.asset_name AND day = (SELECT max(date) FROM rates)
),
loss AS (
    SELECT strategy_name, d.day, sum(value * coalesce(1 - now.nok / nullif(past.nok, 0), 0)) AS loss
    FROM worth CROSS JOIN (SELECT * FROM days WHERE before IS NOT NULL) d
    LEFT JOIN nok_close now ON now.asset_name = worth.asset_name AND now.day = d.day
    LEFT JOIN nok_close past ON past.asset_name = worth.asset_name AND past.day = d.before
    GROUP BY GROUPING SETS ((strategy_name, d.day), (d.day))
),
n AS (SELECT count(*) - 1 AS n FROM rates),
ranked AS (SELECT *, row_number() OVER (PARTITION BY strategy_name ORDER BY loss DESC) AS k FROM loss)
SELECT v.strategy_name, v.value, n AS n_days, max(loss) FILTER (k = (5 * n + 99) // 100) AS loss_95,
       max(loss) FILTER (k = (n + 99) // 100) AS loss_99, max(loss) AS worst_loss
FROM (SELECT strategy_name, sum(value) AS value FROM worth GROUP BY GROUPING SETS ((strategy_name), ())) v
LEFT JOIN ranked r ON r.strategy_name IS NOT DISTINCT FROM v.strategy_name CROSS JOIN n
GROUP BY ALL
