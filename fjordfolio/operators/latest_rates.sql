SELECT date, usdnok, nokkrw FROM fx_rates WHERE date = (SELECT max(date) FROM fx_rates)
