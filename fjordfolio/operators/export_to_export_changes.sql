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
ord AS (
    SELECT export_id, exported_at, lag(export_id) OVER (ORDER BY exported_at, export_id) AS prev_id,
           lag(exported_at) OVER (ORDER BY exported_at, export_id) AS prev_at
    FROM (SELECT export_id, max(exported_at) AS exported_at FROM ledger_export GROUP BY export_id)
),
cnt AS (SELECT export_id, date, asset_name, asset_id, price, currency, amounts, strategy_name, strategy_details, version, count(*) AS n FROM clean GROUP BY ALL),
diff AS (
    SELECT export_id, date, asset_name, asset_id, price, currency, amounts, strategy_name, strategy_details, version, sum(d) AS d FROM (
        SELECT c.export_id, c.date, c.asset_name, c.asset_id, c.price, c.currency, c.amounts, c.strategy_name, c.strategy_details, c.version, c.n AS d FROM cnt c
        WHERE c.export_id IN (SELECT export_id FROM ord WHERE prev_id IS NOT NULL)
        UNION ALL
        SELECT o.export_id, c.date, c.asset_name, c.asset_id, c.price, c.currency, c.amounts, c.strategy_name, c.strategy_details, c.version, -c.n FROM cnt c JOIN ord o ON o.prev_id = c.export_id
    ) GROUP BY ALL HAVING sum(d) <> 0
)
SELECT export_id, CASE WHEN d > 0 THEN 'added' ELSE 'removed' END AS change, date, asset_name, asset_id, price, currency, amounts, strategy_name, strategy_details, version,
       CAST(abs(d) AS BIGINT) AS n FROM diff
