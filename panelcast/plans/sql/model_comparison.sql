WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
predictions AS (
    SELECT DISTINCT id, if(isnan(pred_xgb), NULL, pred_xgb) AS xgb,
           if(isnan(pred_lgbm), NULL, pred_lgbm) AS lgbm, if(isnan(pred_cat), NULL, pred_cat) AS cat
    FROM member_predictions
),
pairs AS (
    SELECT * FROM history JOIN predictions USING (id)
),
long AS (
    FROM (SELECT *, 0.65::DOUBLE * xgb + 0.35::DOUBLE * lgbm AS blend FROM pairs)
    UNPIVOT (p FOR model IN (xgb, lgbm, cat, blend))
)
SELECT model, count(sales - p) AS n_rows,
       sqrt(avg((sales - p) * (sales - p))) AS rmse,
       avg(abs(sales - p)) AS mae,
       100 * avg(2 * abs(sales - p) / nullif(abs(sales) + abs(p), 0)) AS smape,
       100 * avg(2 * abs(sales - p) / (abs(sales) + abs(p) + 1e-8)) AS smape_eps
FROM (VALUES ('xgb'), ('lgbm'), ('cat'), ('blend')) AS models(model) LEFT JOIN long USING (model)
GROUP BY model
