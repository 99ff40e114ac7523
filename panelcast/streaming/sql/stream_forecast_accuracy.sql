WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
)
SELECT date, count(*) AS n_rows, avg(sales - p) AS bias,
       sqrt(avg((sales - p) * (sales - p))) AS rmse,
       avg(abs(sales - p)) AS mae,
       100 * avg(2 * abs(sales - p) / (abs(sales) + abs(p) + 1e-8)) AS smape_eps
FROM scored GROUP BY date
