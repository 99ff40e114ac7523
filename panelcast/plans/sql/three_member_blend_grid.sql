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
first_step AS (
    SELECT *, unnest(range(21))::INT AS step_lgbm
    FROM pairs WHERE sales + xgb + lgbm + cat IS NOT NULL
),
tried AS (
    SELECT step_lgbm, step_xgb, 20 - step_lgbm - step_xgb AS step_cat, sales,
           (step_lgbm * lgbm + step_xgb * xgb + step_cat * cat) / 20 AS p
    FROM (SELECT *, unnest(range(21 - step_lgbm))::INT AS step_xgb FROM first_step)
),
scores AS (
    SELECT step_lgbm, step_xgb, step_cat, count(*) AS n_rows,
           100 * avg(2 * abs(sales - p) / (abs(sales) + abs(p) + 1e-8)) AS smape_eps
    FROM tried GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(smape_eps, 6), step_lgbm, step_xgb) = 1 AS is_best
FROM scores
