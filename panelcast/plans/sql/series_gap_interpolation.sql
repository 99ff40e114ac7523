WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
neighbours AS (
    SELECT *,
           last_value(sales IGNORE NULLS) OVER earlier AS y0,
           max(if(sales IS NULL, NULL, x)) OVER earlier AS x0,
           first_value(sales IGNORE NULLS) OVER later AS y1,
           min(if(sales IS NULL, NULL, x)) OVER later AS x1
    FROM (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS x
          FROM history)
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
           earlier AS (series ROWS UNBOUNDED PRECEDING),
           later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
    SELECT id, sales AS given,
           coalesce(sales, y0 + (y1 - y0) * (x - x0) / (x1 - x0), y0, y1) AS value
    FROM neighbours
)
SELECT id, value AS sales, given IS NULL AND value IS NOT NULL AS is_filled FROM filled
