WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
earlier AS (
    SELECT today.id, today.date - past.date AS age, past.sales
    FROM history AS today
    LEFT JOIN history AS past
        ON past.store_nbr = today.store_nbr AND past.family = today.family
        AND past.date BETWEEN today.date - 84 AND today.date - 1
)
SELECT id,
       max(sales) FILTER (age = 1) AS day_lag_1,
       max(sales) FILTER (age = 7) AS day_lag_7,
       max(sales) FILTER (age = 14) AS day_lag_14,
       max(sales) FILTER (age = 28) AS day_lag_28,
       max(sales) FILTER (age = 56) AS day_lag_56,
       max(sales) FILTER (age = 84) AS day_lag_84,
       count(sales) FILTER (age <= 7) AS n_known_7,
       avg(sales) FILTER (age <= 7) AS day_mean_7,
       count(sales) FILTER (age <= 28) AS n_known_28,
       avg(sales) FILTER (age <= 28) AS day_mean_28
FROM earlier GROUP BY id
