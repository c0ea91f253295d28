SELECT asset_name, asset_id, price, currency, updated_at,
       CAST(DATE '2026-12-31' - updated_at AS INTEGER) AS age_days
FROM instruments WHERE updated_at < DATE '2026-12-31' - INTERVAL 30 DAY
