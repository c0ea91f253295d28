SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS calendar_date
FROM fx_rates HAVING min(date) IS NOT NULL
