WITH counts AS (
    SELECT DISTINCT date, store_nbr, transactions AS n FROM store_transactions
)
SELECT date, store_nbr, n AS transactions,
       (isodow(date) - 1)::INT AS dow,
       (date IN (SELECT date FROM holiday_events))::INT AS is_holiday,
       lag(n, 1) OVER series AS lag_1,
       lag(n, 7) OVER series AS lag_7,
       lag(n, 28) OVER series AS lag_28,
       if(count(n) OVER w7 = 7, avg(n) OVER w7, NULL) AS rmean_7,
       if(count(n) OVER w7 = 7, stddev_samp(n) OVER w7, NULL) AS rstd_7,
       if(count(n) OVER w28 = 28, avg(n) OVER w28, NULL) AS rmean_28,
       if(count(n) OVER w28 = 28, stddev_samp(n) OVER w28, NULL) AS rstd_28
FROM counts
WINDOW series AS (PARTITION BY store_nbr ORDER BY date),
       w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
