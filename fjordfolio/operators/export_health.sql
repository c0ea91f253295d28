WITH clean AS (
    SELECT export_id, exported_at, row_no,
           NULLIF(regexp_replace(date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS date,
           NULLIF(regexp_replace(asset_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS asset_name,
           NULLIF(regexp_replace(asset_id, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS asset_id,
           NULLIF(regexp_replace(price, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS price,
           NULLIF(regexp_replace(currency, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS currency,
           NULLIF(regexp_replace(amounts, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS amounts,
           NULLIF(regexp_replace(strategy_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS strategy_name,
           NULLIF(regexp_replace(strategy_details, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS strategy_details,
           NULLIF(regexp_replace(version, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS version
    FROM ledger_export
),
parsed AS (
    SELECT export_id, exported_at, row_no,
           CASE WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                THEN try_strptime(date, '%Y/%m/%d')::DATE END AS p_date,
           asset_name, asset_id,
           CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS p_price,
           currency,
           CASE WHEN regexp_full_match(amounts, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(amounts, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS p_amounts,
           strategy_name, strategy_details,
           CASE WHEN regexp_full_match(version, '[+-]?[0-9]+') THEN TRY_CAST(version AS BIGINT) END AS p_version,
           version AS version_cell,
           date AS date_cell, price AS price_cell, amounts AS amounts_cell
    FROM clean
),
flags AS (
    SELECT *,
           p_date IS NOT NULL AND p_price IS NOT NULL AND p_amounts IS NOT NULL
               AND (version_cell IS NULL OR p_version IS NOT NULL) AS parses,
           p_date IS NOT NULL AND p_price IS NOT NULL AND p_amounts IS NOT NULL
               AND (version_cell IS NULL OR p_version IS NOT NULL)
               AND currency IS NOT NULL AND strategy_name IS NOT NULL AS valid
    FROM parsed
),
per AS (
    SELECT f.export_id, max(f.exported_at) AS exported_at, count(*) AS n_rows,
           count(*) FILTER (WHERE NOT f.valid) AS n_invalid,
           count(*) FILTER (WHERE f.asset_name IS NULL) AS n_blank_name
    FROM flags f GROUP BY f.export_id
),
tuples AS (SELECT export_id, count(*) AS n_distinct FROM (SELECT DISTINCT export_id, date, asset_name, asset_id, price, currency, amounts, strategy_name, strategy_details, version FROM clean) GROUP BY export_id)
SELECT per.export_id, per.exported_at, per.n_rows, per.n_invalid, per.n_blank_name,
       CAST(per.n_rows - tuples.n_distinct AS BIGINT) AS n_extra_copies
FROM per JOIN tuples USING (export_id)
