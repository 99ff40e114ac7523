WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
calibration AS (
    SELECT family, count(*) AS n, list(sales - p ORDER BY sales - p) AS residuals
    FROM scored WHERE date <= (SELECT max(date) - 28 FROM scored) GROUP BY family
),
bounded AS (
    SELECT family, sales, greatest(p + residuals[(n + 19) // 20], 0) AS low,
           greatest(p + residuals[(19 * n + 19) // 20], 0) AS high
    FROM scored JOIN calibration USING (family)
    WHERE date > (SELECT max(date) - 28 FROM scored)
)
SELECT family, count(*) AS n_rows, count(*) FILTER (sales < low - 1e-9) AS n_below,
       count(*) FILTER (sales > high + 1e-9) AS n_above, avg(high - low) AS mean_width,
       avg((sales BETWEEN low - 1e-9 AND high + 1e-9)::INT) AS coverage
FROM bounded GROUP BY family
