WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
levels AS (
    SELECT family, sales, if(count(sales) OVER w28 = 28, avg(sales) OVER w28, NULL) AS level,
           coalesce(onpromotion > 0, false)::INT AS is_promoted,
           (date IN (SELECT date FROM holiday_events))::INT AS is_holiday
    FROM history
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
           w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT family, is_promoted, is_holiday, count(*) AS n_rows, sum(sales) AS total_sales,
       sum(level) AS total_level, if(total_level > 1e-9, total_sales / total_level, NULL) AS lift
FROM levels WHERE sales + level IS NOT NULL GROUP BY family, is_promoted, is_holiday
