WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
series AS (
    SELECT store_nbr, family, count(*) FILTER (sales > 0) AS n_selling_days,
           count(sales) / nullif(n_selling_days, 0) AS days_per_sale,
           avg(sales * sales) FILTER (sales > 0) / (avg(sales) FILTER (sales > 0)) ** 2 - 1
               AS squared_variation
    FROM history GROUP BY store_nbr, family
)
SELECT *, CASE
    WHEN n_selling_days = 0 THEN 'dead'
    WHEN round(days_per_sale, 6) < 1.32
        THEN if(round(squared_variation, 6) < 0.49, 'smooth', 'erratic')
    ELSE if(round(squared_variation, 6) < 0.49, 'intermittent', 'lumpy') END AS pattern
FROM series
