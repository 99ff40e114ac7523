WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
)
SELECT id, promoted AS onpromotion,
       lag(promoted, 1) OVER series AS onpromotion_lag1,
       lag(promoted, 7) OVER series AS onpromotion_lag7,
       (sum(promoted) OVER w7)::BIGINT AS onpromotion_rsum7,
       avg(promoted) OVER w28 AS onpromotion_rmean28,
       if(count(sales) OVER w7 = 7, avg(sales) OVER w7 * promoted, 0) AS int_rmean7_onpromo
FROM (SELECT *, coalesce(onpromotion, 0) AS promoted FROM history)
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
       w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
