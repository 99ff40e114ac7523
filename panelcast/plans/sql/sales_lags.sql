WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
)
SELECT id,
       lag(sales, 1) OVER series AS lag_1,
       lag(sales, 7) OVER series AS lag_7,
       lag(sales, 14) OVER series AS lag_14,
       lag(sales, 28) OVER series AS lag_28,
       lag(sales, 56) OVER series AS lag_56,
       lag(sales, 84) OVER series AS lag_84
FROM history
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
