WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
calibration AS (
    SELECT family, count(*) AS n, list(sales - p ORDER BY sales - p) AS residuals
    FROM scored WHERE date <= (SELECT max(date) - 28 FROM scored) GROUP BY family
)
SELECT id, family, p, coalesce(n, 0) AS n_calibration,
       if(n > 0, greatest(p + residuals[(n + 19) // 20], 0), NULL) AS lower_bound,
       if(n > 0, greatest(p + residuals[(19 * n + 19) // 20], 0), NULL) AS upper_bound
FROM scored LEFT JOIN calibration USING (family)
WHERE date > (SELECT max(date) - 28 FROM scored)
