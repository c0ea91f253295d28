SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(usdnok) AS avg_usdnok,
       avg(nokkrw) AS avg_nokkrw, min(usdnok) AS min_usdnok, max(usdnok) AS max_usdnok, count(*) AS n_rows
FROM fx_rates WHERE date IS NOT NULL GROUP BY month
