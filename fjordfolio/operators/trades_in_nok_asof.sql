WITH rd AS (
    SELECT l.*, (SELECT max(f.date) FROM fx_rates f WHERE f.date <= l.date) AS rate_date FROM ledger l
),
txa AS (
    SELECT rd.date, rd.rate_date, rd.asset_name, rd.asset_id,
           CASE WHEN rd.currency = 'NOK' THEN rd.price
                WHEN rd.currency = 'USD' THEN rd.price * f.usdnok
                WHEN rd.currency = 'KRW' THEN rd.price / NULLIF(f.nokkrw, 0) END AS price,
           rd.currency AS original_currency, rd.amounts, rd.strategy_name, rd.strategy_details,
           rd.version AS transaction_version
    FROM rd LEFT JOIN fx_rates f ON f.date = rd.rate_date
)
SELECT * FROM txa
