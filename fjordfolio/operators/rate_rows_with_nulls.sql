SELECT c AS column, date, usdnok, nokkrw FROM (
    SELECT 'date' AS c, * FROM fx_rates WHERE date IS NULL
    UNION ALL SELECT 'usdnok', * FROM fx_rates WHERE usdnok IS NULL
    UNION ALL SELECT 'nokkrw', * FROM fx_rates WHERE nokkrw IS NULL)
