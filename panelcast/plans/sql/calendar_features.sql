SELECT id, date,
       (isodow(date) - 1)::INT AS dow,
       day(date)::INT AS dom,
       week(date)::INT AS week,
       month(date)::INT AS month,
       year(date)::INT AS year,
       (isodow(date) >= 6)::INT AS is_weekend,
       (day(date) = 1)::INT AS is_month_start,
       (day(date + 1) = 1)::INT AS is_month_end,
       (isodow(date) = 5 AND day(date + 1) = 1)::INT AS is_friday_month_end
FROM daily_sales
