WITH entries AS (
  SELECT asset_name, date, price, currency, amounts, count(*) AS n
  FROM ledger WHERE asset_name IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT a.asset_name AS asset_name_1, a.date AS date_1, a.price AS price_1,
       b.asset_name AS asset_name_2, b.date AS date_2, b.price AS price_2,
       a.currency, a.amounts, a.n AS n_1, b.n AS n_2
FROM entries a JOIN entries b
  ON a.currency = b.currency AND a.amounts = b.amounts
  AND lower(trim(a.asset_name)) = lower(trim(b.asset_name))
WHERE (a.date, a.price, a.asset_name) < (b.date, b.price, b.asset_name)
  AND b.date - a.date <= 3
  AND greatest(a.price, b.price) <= 1.01 * least(a.price, b.price)
