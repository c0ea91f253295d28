WITH s AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM fx_rates HAVING min(date) IS NOT NULL
)
SELECT date, CAST(isodow(date) AS INTEGER) AS weekday FROM s
WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM fx_rates WHERE date IS NOT NULL)
