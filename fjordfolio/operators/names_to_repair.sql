WITH used AS (
  SELECT 'asset_name' AS "column", asset_name AS value, count(*) AS n_trades FROM ledger GROUP BY ALL
  UNION ALL SELECT 'strategy_name', strategy_name, count(*) FROM ledger GROUP BY ALL
), listed AS (
  SELECT DISTINCT 'asset_name' AS "column", asset_name AS name FROM instruments
  UNION SELECT DISTINCT 'strategy_name', name FROM strategies
), keyed AS (
  SELECT *, regexp_replace(lower(name), '[^\p{L}\p{N}]', '', 'g') AS letters FROM listed
)
SELECT u."column", u.value, k.name AS suggestion, u.n_trades
FROM used u LEFT JOIN keyed k
  ON u."column" = k."column" AND k.letters <> ''
  AND k.letters = regexp_replace(lower(u.value), '[^\p{L}\p{N}]', '', 'g')
WHERE u.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l."column" = u."column" AND l.name = u.value)
