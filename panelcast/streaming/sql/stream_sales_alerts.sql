WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
recent AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) <= 28
),
levels AS (
    SELECT store_nbr, family, avg(sales) AS level_mean, stddev_samp(sales) AS level_std
    FROM recent GROUP BY ALL HAVING count(sales) >= 2
)
SELECT DISTINCT delivery_id, date, store_nbr, family, sales, level_mean, level_std,
       (sales - level_mean) / (level_std + 1e-6) AS zscore
FROM sales_feed JOIN levels USING (store_nbr, family)
WHERE NOT isnan(sales) AND abs(zscore) > 3
