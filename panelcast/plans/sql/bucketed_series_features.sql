WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
)
SELECT id,
       lag(sales, 1) OVER series AS lag_1,
       lag(sales, 7) OVER series AS lag_7,
       lag(sales, 14) OVER series AS lag_14,
       lag(sales, 28) OVER series AS lag_28,
       lag(sales, 56) OVER series AS lag_56,
       lag(sales, 84) OVER series AS lag_84,
       if(count(sales) OVER w7 = 7, avg(sales) OVER w7, NULL) AS rmean_7,
       if(count(sales) OVER w7 = 7, stddev_samp(sales) OVER w7, NULL) AS rstd_7,
       if(count(sales) OVER w28 = 28, avg(sales) OVER w28, NULL) AS rmean_28,
       if(count(sales) OVER w28 = 28, stddev_samp(sales) OVER w28, NULL) AS rstd_28,
       if(count(sales) OVER w56 = 56, avg(sales) OVER w56, NULL) AS rmean_56,
       if(count(sales) OVER w56 = 56, stddev_samp(sales) OVER w56, NULL) AS rstd_56
FROM history
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
       w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
       w56 AS (series ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
