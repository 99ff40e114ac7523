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
usable AS (
    SELECT * FROM pairs WHERE sales + xgb + lgbm IS NOT NULL
),
tried AS (
    SELECT store_nbr, family, step, date <= (SELECT max(date) - 28 FROM usable) AS fits,
           step / 20 * lgbm + (1 - step / 20) * xgb AS p,
           200 * abs(sales - p) / (abs(sales) + abs(p) + 1e-8) AS loss
    FROM (SELECT *, unnest(range(21)) AS step FROM usable)
),
scores AS (
    SELECT store_nbr, family, step, count(*) FILTER (fits) AS n_fit, avg(loss) FILTER (fits) AS fit,
           count(*) FILTER (NOT fits) AS n_test, avg(loss) FILTER (NOT fits) AS test
    FROM tried GROUP BY ALL
)
SELECT store_nbr, family, n_fit, step / 20 AS w_lgbm, n_test, test AS smape_own,
       max(test) FILTER (step = 7) OVER (PARTITION BY store_nbr, family) AS smape_shared
FROM scores WHERE n_fit > 0
QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY round(fit, 6), step) = 1
