WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
folds AS (
    SELECT fold, latest - 7 * (4 - fold) AS val_end, val_end - 7 AS train_end
    FROM (SELECT max(date) AS latest, unnest([1, 2, 3, 4]) AS fold FROM daily_sales)
),
wide AS (
    SELECT date, sales,
           lag(sales, 1) OVER series AS lag_1,
           lag(sales, 7) OVER series AS lag_7,
           if(count(sales) OVER w28 = 28, avg(sales) OVER w28, NULL) AS rmean_28
    FROM history
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
           w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY sales + lag_1 + lag_7 + rmean_28 IS NOT NULL
),
long AS (
    FROM wide UNPIVOT (p FOR baseline IN (lag_1, lag_7, rmean_28))
)
SELECT fold, baseline, train_end, val_end, count(*) AS n_val,
       sqrt(avg((sales - p) * (sales - p))) AS rmse,
       avg(abs(sales - p)) AS mae,
       100 * avg(2 * abs(sales - p) / nullif(abs(sales) + abs(p), 0)) AS smape
FROM long JOIN folds ON date > train_end AND date <= val_end
GROUP BY ALL
