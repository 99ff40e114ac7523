WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
wide AS (
    SELECT family, sales,
           lag(sales, 1) OVER series AS lag_1,
           lag(sales, 7) OVER series AS lag_7,
           lag(sales, 28) OVER series AS lag_28,
           if(count(sales) OVER w7 = 7, avg(sales) OVER w7, NULL) AS rmean_7,
           coalesce(onpromotion, 0)::DOUBLE AS onpromotion,
           coalesce(transactions, 0)::DOUBLE AS transactions
    FROM history LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (date, store_nbr)
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
           w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
long AS (
    SELECT family, feature, if(sales IS NULL, NULL, value) AS x, if(value IS NULL, NULL, sales) AS y
    FROM wide UNPIVOT INCLUDE NULLS (
        value FOR feature IN (lag_1, lag_7, lag_28, rmean_7, onpromotion, transactions))
)
SELECT family, feature, count(x) AS n_rows,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM long GROUP BY family, feature
