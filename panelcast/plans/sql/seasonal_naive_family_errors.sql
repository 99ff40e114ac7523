WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
forecasts AS (
    SELECT *, lag(sales, 7) OVER series AS p
    FROM history
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
),
errors AS (
    SELECT family, count(*) AS n_rows,
           sqrt(avg((sales - p) * (sales - p))) AS rmse,
           avg(abs(sales - p)) AS mae,
           100 * avg(2 * abs(sales - p) / nullif(abs(sales) + abs(p), 0)) AS smape
    FROM forecasts
    WHERE date > (SELECT max(date) - 28 FROM daily_sales) AND sales - p IS NOT NULL
    GROUP BY family
)
SELECT *, (row_number() OVER (ORDER BY round(mae, 6) DESC, family))::INT AS place FROM errors
