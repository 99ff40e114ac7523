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
choices AS (
    SELECT id, sales, unnest(['weighted', 'mismatched', 'fallback']) AS setup,
           unnest(['blend', 'lgbm', 'xgb']) AS chosen,
           unnest([(13 * xgb + 7 * lgbm) / 20, lgbm, xgb]) AS pred_best
    FROM pairs
)
SELECT setup, id, chosen, pred_best, sales - pred_best AS resid_best FROM choices
