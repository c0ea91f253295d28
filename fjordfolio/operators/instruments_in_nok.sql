WITH inok AS (
    SELECT i.asset_name, i.asset_id, i.main_group, i.sub_group, i.sector, i.region, i.sub_region,
           CASE WHEN i.currency = 'NOK' THEN i.price
                WHEN i.currency = 'USD' THEN i.price * r.usdnok
                WHEN i.currency = 'KRW' THEN i.price / NULLIF(r.nokkrw, 0) END AS price,
           i.currency AS original_currency, i.updated_at
    FROM instruments i
    LEFT JOIN (SELECT * FROM fx_rates WHERE date = (SELECT max(date) FROM fx_rates)) r ON TRUE
)
SELECT * FROM inok
