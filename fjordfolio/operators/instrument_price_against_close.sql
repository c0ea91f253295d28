SELECT i.asset_name, i.asset_id, i.updated_at, i.price, c.close,
       (i.price - c.close) / NULLIF(c.close, 0) AS rel_diff
FROM instruments i JOIN daily_closes c ON c.symbol = i.asset_id AND c.date = i.updated_at AND c.close IS NOT NULL
