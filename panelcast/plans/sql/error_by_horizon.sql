WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
ahead AS (
    SELECT *, (date - (SELECT max(date) - 28 FROM daily_sales))::INT AS horizon
    FROM history WHERE sales IS NOT NULL
)
SELECT today.horizon, count(*) AS n_rows, avg(abs(today.sales - fixed.sales)) AS mae_fixed,
       avg(abs(today.sales - rolling.sales)) AS mae_rolling
FROM ahead AS today
JOIN ahead AS fixed ON fixed.store_nbr = today.store_nbr AND fixed.family = today.family
    AND fixed.horizon = (today.horizon - 1) % 7 - 6
JOIN ahead AS rolling ON rolling.store_nbr = today.store_nbr AND rolling.family = today.family
    AND rolling.horizon = today.horizon - 7
WHERE today.horizon > 0
GROUP BY today.horizon
