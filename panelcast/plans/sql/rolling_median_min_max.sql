WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
)
SELECT id,
       if(count(sales) OVER w7 = 7, median(sales) OVER w7, NULL) AS rmed_7,
       if(count(sales) OVER w7 = 7, min(sales) OVER w7, NULL) AS rmin_7,
       if(count(sales) OVER w7 = 7, max(sales) OVER w7, NULL) AS rmax_7,
       if(count(sales) OVER w28 = 28, median(sales) OVER w28, NULL) AS rmed_28,
       if(count(sales) OVER w28 = 28, min(sales) OVER w28, NULL) AS rmin_28,
       if(count(sales) OVER w28 = 28, max(sales) OVER w28, NULL) AS rmax_28,
       if(count(sales) OVER w56 = 56, median(sales) OVER w56, NULL) AS rmed_56,
       if(count(sales) OVER w56 = 56, min(sales) OVER w56, NULL) AS rmin_56,
       if(count(sales) OVER w56 = 56, max(sales) OVER w56, NULL) AS rmax_56
FROM history
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
       w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
       w56 AS (series ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
