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
tried AS (
    SELECT step, sales, step / 20 AS w_lgbm, w_lgbm * lgbm + (1 - w_lgbm) * xgb AS p
    FROM (SELECT *, unnest(range(21))::INT AS step FROM pairs)
    WHERE sales + xgb + lgbm IS NOT NULL
),
scores AS (
    SELECT step, w_lgbm, count(*) AS n_rows,
           100 * avg(2 * abs(sales - p) / (abs(sales) + abs(p) + 1e-8)) AS smape_eps
    FROM tried GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(smape_eps, 6), step) = 1 AS is_best FROM scores
