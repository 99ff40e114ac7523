WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
)
SELECT id,
       [coalesce(lag(sales) OVER series, 0), 0, isodow(date) - 1, store_nbr, 0,
        coalesce(onpromotion, 0)]::DOUBLE[] AS features,
       sales AS label
FROM history
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
