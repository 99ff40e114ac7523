WITH predictions AS (
    SELECT DISTINCT id, if(isnan(pred_xgb), NULL, pred_xgb) AS xgb,
           if(isnan(pred_lgbm), NULL, pred_lgbm) AS lgbm, if(isnan(pred_cat), NULL, pred_cat) AS cat
    FROM member_predictions
),
long AS (
    FROM predictions UNPIVOT (p FOR member IN (xgb, lgbm, cat))
),
covered AS (
    SELECT date FROM daily_sales SEMI JOIN predictions USING (id)
),
expected AS (
    SELECT id FROM daily_sales
    WHERE date BETWEEN (SELECT min(date) FROM covered) AND (SELECT max(date) FROM covered)
),
findings AS (
    SELECT name AS member, (SELECT count(*) FROM expected) AS n_expected,
           (SELECT count(*) FROM expected
            WHERE id NOT IN (SELECT id FROM long WHERE member = name)) AS n_missing,
           (SELECT count(*) FROM long SEMI JOIN expected USING (id)
            WHERE member = name AND p < 0) AS n_negative,
           (SELECT count(*) FROM long ANTI JOIN daily_sales USING (id)
            WHERE member = name) AS n_stray
    FROM (VALUES ('xgb'), ('lgbm'), ('cat')) AS members(name)
)
SELECT *, n_expected > 0 AND n_missing = 0 AND n_negative = 0 AS passed FROM findings
