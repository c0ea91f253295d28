WITH days AS (
  SELECT asset_name, date, sum(sum(amounts)) OVER (PARTITION BY asset_name ORDER BY date) AS units
  FROM ledger WHERE asset_name IS NOT NULL AND amounts <> 999999 GROUP BY asset_name, date
), starts AS (
  SELECT asset_name, date AS start_date FROM days
  QUALIFY units > 0 AND coalesce(lag(units) OVER (PARTITION BY asset_name ORDER BY date), 0) <= 0
), periods AS (
  SELECT s.asset_name, s.start_date,
         (SELECT min(d.date) FROM days d WHERE d.asset_name = s.asset_name AND d.date > s.start_date AND d.units <= 0) AS end_date
  FROM starts s
), listed AS (
  SELECT asset_name, asset_id FROM instruments WHERE asset_name IS NOT NULL AND asset_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY updated_at DESC, asset_id, currency) = 1
), closes AS (
  SELECT symbol, date, min(close) AS close FROM daily_closes WHERE close > 0
  GROUP BY symbol, date HAVING min(close) = max(close)
), met AS (
  SELECT p.asset_name, p.start_date, c.date, c.close,
         max(c.close) OVER (PARTITION BY p.asset_name, p.start_date ORDER BY c.date) AS top
  FROM periods p JOIN listed USING (asset_name) JOIN closes c
    ON c.symbol = asset_id AND c.date >= p.start_date AND c.date <= coalesce(p.end_date, c.date)
)
SELECT p.asset_name, p.start_date, p.end_date,
       (SELECT max(d.units)::BIGINT FROM days d WHERE d.asset_name = p.asset_name
         AND d.date >= p.start_date AND d.date <= coalesce(p.end_date, d.date)) AS max_units,
       max(m.close) AS high_close, min(m.close) AS low_close, max((m.top - m.close) / m.top) AS max_fall
FROM periods p LEFT JOIN met m USING (asset_name, start_date)
GROUP BY ALL
