WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
)
SELECT id,
       avg(sales) OVER w7 AS store_family_7_mean,
       avg(sales) OVER w28 AS store_family_28_mean,
       stddev_samp(sales) OVER w7 AS store_family_7_std,
       (sales - store_family_7_mean) / (coalesce(store_family_7_std, 0) + 1e-6) AS sf_zscore
FROM history
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
       w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
