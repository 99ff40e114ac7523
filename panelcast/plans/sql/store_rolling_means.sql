WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
stores AS (
    SELECT store_nbr, date,
           if(count(level) OVER w7 = 7, avg(level) OVER w7, NULL) AS store_nbr_7_mean,
           if(count(level) OVER w28 = 28, avg(level) OVER w28, NULL) AS store_nbr_28_mean,
           avg(level) OVER w7 AS store_7_mean
    FROM (SELECT store_nbr, date, avg(sales) AS level FROM history GROUP BY ALL)
    WINDOW store AS (PARTITION BY store_nbr ORDER BY date),
           w7 AS (store ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w28 AS (store ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT id, date, store_nbr, store_nbr_7_mean, store_nbr_28_mean, store_7_mean
FROM history JOIN stores USING (store_nbr, date)
