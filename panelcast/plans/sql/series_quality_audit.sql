WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
steps AS (
    SELECT *, coalesce(date - lag(date) OVER series - 1, 0) AS gap,
           count(*) FILTER (sales IS DISTINCT FROM 0) OVER series AS stretch
    FROM history
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
),
runs AS (
    SELECT *, count(*) FILTER (sales = 0) OVER (PARTITION BY store_nbr, family, stretch) AS zeros
    FROM steps
)
SELECT store_nbr, family, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       max(date) - min(date) + 1 - count(*) AS n_missing_days, max(gap) AS longest_gap,
       count(*) - count(sales) AS n_null, count(*) FILTER (sales < 0) AS n_negative,
       count(*) FILTER (sales = 0) AS n_zero, max(zeros) AS longest_zero_run
FROM runs GROUP BY store_nbr, family
