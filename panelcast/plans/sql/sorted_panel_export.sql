SELECT row_number() OVER (ORDER BY date, store_nbr, family) - 1 AS row_nbr, *
FROM daily_sales
