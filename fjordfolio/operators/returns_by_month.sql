WITH rates AS (SELECT date, avg(usdnok) AS usdnok, avg(nokkrw) AS nokkrw FROM fx_rates WHERE date IS NOT NULL GROUP BY date),
listing AS (
    SELECT asset_name, asset_id, currency FROM instruments WHERE asset_name IS NOT NULL AND asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY updated_at DESC, asset_id, currency) = 1
),
good AS (SELECT symbol, date, min(close) AS close FROM daily_closes WHERE close > 0 GROUP BY ALL HAVING min(close) = max(close)),
days AS (
    SELECT last_day(CAST(m AS DATE)) AS day
    FROM (SELECT unnest(generate_series((SELECT least(min(date), (SELECT min(date) FROM ledger)) FROM daily_closes) - INTERVAL 2 MONTH, (SELECT max(date) FROM rates) + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS m)
    GROUP BY ALL
),
priced AS (
    SELECT a.asset_name, a.day, a.currency, g.close
    FROM (SELECT * FROM listing, days) a ASOF JOIN good g ON a.asset_id = g.symbol AND a.day >= g.date
),
nok_close AS (
    SELECT p.asset_name, p.day, CASE p.currency WHEN 'NOK' THEN close WHEN 'USD' THEN close * usdnok WHEN 'KRW' THEN close / nullif(nokkrw, 0) END AS nok
    FROM priced p ASOF LEFT JOIN rates r ON p.day >= r.date
),
dated AS (SELECT * FROM ledger WHERE asset_name IS NOT NULL AND amounts <> 999999),
trade AS (
    SELECT t.strategy_name, t.asset_name, t.date, t.amounts,
           CASE t.currency WHEN 'NOK' THEN price WHEN 'USD' THEN price * usdnok WHEN 'KRW' THEN price / nullif(nokkrw, 0) END AS nok
    FROM dated t ASOF LEFT JOIN rates r ON t.date >= r.date
),
income AS (
    SELECT strategy_name, asset_name, last_day(d.date) AS day,
           CASE d.currency WHEN 'NOK' THEN amount WHEN 'USD' THEN amount * usdnok WHEN 'KRW' THEN amount / nullif(nokkrw, 0) END AS nok
    FROM dividends d ASOF LEFT JOIN rates r ON d.date >= r.date
    WHERE asset_name IN (SELECT asset_name FROM ledger)
),
month AS (
    SELECT strategy_name, day FROM (SELECT strategy_name, min(date) AS first FROM trade GROUP BY ALL), days
    WHERE day >= first AND day <= last_day((SELECT max(date) FROM rates))
),
asset AS (SELECT strategy_name, asset_name FROM trade UNION SELECT strategy_name, asset_name FROM income),
moved AS (
    SELECT m.strategy_name, m.day, a.asset_name,
           coalesce(sum(amounts) FILTER (last_day(t.date) < m.day), 0) AS before, coalesce(sum(amounts), 0) AS after,
           coalesce(sum(t.nok * amounts) FILTER (last_day(t.date) = m.day), 0) AS paid_in,
           count(t.date) FILTER (last_day(t.date) = m.day AND t.nok IS NULL) AS unpriced
    FROM month m JOIN asset a USING (strategy_name)
    LEFT JOIN trade t ON t.strategy_name = m.strategy_name AND t.asset_name = a.asset_name AND t.date <= m.day
    GROUP BY ALL
),
received AS (SELECT strategy_name, asset_name, day, sum(nok) AS nok FROM income GROUP BY ALL),
summed AS (
    SELECT v.strategy_name, v.day, sum(before * c0.nok) AS start_value, sum(after * c1.nok) AS end_value,
           sum(paid_in) AS paid_in, sum(coalesce(i.nok, 0)) AS income
    FROM moved v JOIN nok_close c1 ON c1.asset_name = v.asset_name AND c1.day = v.day AND c1.nok IS NOT NULL
    JOIN nok_close c0 ON c0.asset_name = v.asset_name AND c0.day = last_day(CAST(v.day - INTERVAL 1 MONTH AS DATE)) AND c0.nok IS NOT NULL
    LEFT JOIN received i ON i.strategy_name = v.strategy_name AND i.asset_name = v.asset_name AND i.day = v.day
    WHERE unpriced = 0 GROUP BY ALL
),
filled AS (
    SELECT strategy_name, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(start_value, 0) AS start_value,
           coalesce(end_value, 0) AS end_value, coalesce(paid_in, 0) AS paid_in, coalesce(income, 0) AS income
    FROM month LEFT JOIN summed USING (strategy_name, day)
)
SELECT *, CASE WHEN start_value + paid_in / 2 > 0 THEN (end_value + income - start_value - paid_in) / (start_value + paid_in / 2) END AS total_return
FROM filled
