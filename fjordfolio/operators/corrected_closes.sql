SELECT symbol, date, count(*) AS n, count(DISTINCT close) AS n_distinct, min(close) AS min_close,
       max(close) AS max_close
FROM daily_closes GROUP BY symbol, date HAVING count(*) > 1
