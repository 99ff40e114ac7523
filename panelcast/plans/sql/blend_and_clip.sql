WITH predictions AS (
    SELECT DISTINCT id, if(isnan(pred_xgb), NULL, pred_xgb) AS xgb,
           if(isnan(pred_lgbm), NULL, pred_lgbm) AS lgbm, if(isnan(pred_cat), NULL, pred_cat) AS cat
    FROM member_predictions
)
SELECT id, 0.65::DOUBLE * xgb + 0.35::DOUBLE * lgbm AS blend, (xgb + lgbm + cat) / 3 AS equal_blend,
       if(blend < 0, 0, blend) AS sales
FROM predictions
