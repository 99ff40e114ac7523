WITH past AS (
    SELECT sales, coalesce(avg(sales) OVER overall, 0) AS prior,
           (coalesce(sum(sales) OVER of_family, 0) + prior) / (count(*) OVER of_family + 1)
               AS family_code,
           coalesce(sum(sales) OVER of_series, 0) AS total, count(*) OVER of_series AS n
    FROM daily_sales
    WHERE date <= (SELECT max(date) - 28 FROM daily_sales) AND NOT isnan(sales)
    WINDOW overall AS (
               ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           of_family AS (PARTITION BY family
               ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           of_series AS (PARTITION BY store_nbr, family
               ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
tried AS (
    SELECT CASE WHEN n >= 28 THEN 28 WHEN n >= 7 THEN 7 WHEN n >= 1 THEN 1 ELSE 0 END
               AS min_past_rows,
           drawn_to, sales - (total + if(drawn_to = 'family', family_code, prior)) / (n + 1) AS miss
    FROM (SELECT *, unnest(['overall', 'family']) AS drawn_to FROM past)
)
SELECT 'series' AS category, min_past_rows, drawn_to, count(*) AS n_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM tried GROUP BY ALL
