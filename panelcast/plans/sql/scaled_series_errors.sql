WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
naive AS (
    SELECT store_nbr, family, sales - lag(sales, 7) OVER series AS miss
    FROM history WHERE date < (SELECT min(date) FROM scored)
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
),
scales AS (
    SELECT store_nbr, family, avg(abs(miss)) AS naive_mae, sqrt(avg(miss * miss)) AS naive_rmse
    FROM naive GROUP BY ALL HAVING naive_mae > 0
),
errors AS (
    SELECT store_nbr, family, count(*) AS n_rows,
           avg(abs(sales - p)) AS mae,
           sqrt(avg((sales - p) * (sales - p))) AS rmse
    FROM scored GROUP BY ALL
)
SELECT errors.*, mae / naive_mae AS mase, rmse / naive_rmse AS rmsse
FROM errors LEFT JOIN scales USING (store_nbr, family)
