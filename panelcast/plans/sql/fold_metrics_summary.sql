WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
folds AS (
    SELECT fold, latest - 7 * (4 - fold) AS val_end, val_end - 7 AS train_end
    FROM (SELECT max(date) AS latest, unnest([1, 2, 3, 4]) AS fold FROM scored)
),
per_fold AS (
    SELECT fold, train_end, val_end, count(*) AS n_val,
           sqrt(avg((sales - p) * (sales - p))) AS rmse,
           avg(abs(sales - p)) AS mae,
           100 * avg(2 * abs(sales - p) / nullif(abs(sales) + abs(p), 0)) AS smape
    FROM scored JOIN folds ON date > train_end AND date <= val_end
    GROUP BY ALL
)
SELECT *, avg(rmse) OVER () AS cv_rmse, avg(mae) OVER () AS cv_mae, avg(smape) OVER () AS cv_smape
FROM per_fold
