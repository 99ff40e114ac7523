WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
earlier AS (
    SELECT ahead.id, ahead.date - past.date AS age, past.sales
    FROM future_days AS ahead
    LEFT JOIN history AS past
        ON past.store_nbr = ahead.store_nbr AND past.family = ahead.family
        AND past.date BETWEEN ahead.date - 84 AND ahead.date - 28
)
SELECT id,
       max(sales) FILTER (age = 28) AS day_lag_28,
       max(sales) FILTER (age = 56) AS day_lag_56,
       max(sales) FILTER (age = 84) AS day_lag_84,
       count(sales) FILTER (age <= 55) AS n_known,
       avg(sales) FILTER (age <= 55) AS level_mean,
       stddev_samp(sales) FILTER (age <= 55) AS level_std
FROM earlier GROUP BY id
