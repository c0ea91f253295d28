WITH days AS (
    SELECT symbol, date, min(close) AS close FROM daily_closes WHERE close IS NOT NULL
    GROUP BY symbol, date HAVING min(close) = max(close)
),
latest AS (SELECT symbol, max(date) AS day, arg_max(close, date) AS last_close FROM days GROUP BY symbol),
lumps AS (SELECT DISTINCT asset_name AS lump FROM ledger WHERE amounts = 999999),
i AS (
    SELECT instruments.*, day, last_close, lump IS NULL AND coalesce(day >= updated_at, false) AS moves
    FROM instruments LEFT JOIN latest ON asset_id = symbol LEFT JOIN lumps ON asset_name = lump
)
SELECT asset_name, asset_id, main_group, sub_group, sector, region, sub_region,
       CASE WHEN moves THEN last_close ELSE price END AS price, currency,
       CASE WHEN moves THEN day ELSE updated_at END AS updated_at
FROM i
