WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
segments AS (
    SELECT sales, p, unnest(['family', 'store', 'dow']) AS dimension,
           unnest([family, store_nbr::VARCHAR, (isodow(date) - 1)::VARCHAR]) AS segment
    FROM scored
)
SELECT dimension, segment, count(*) AS n_rows, avg(sales - p) AS bias,
       avg(abs(sales - p)) AS abs_mae_resid,
       100 * avg(2 * abs(sales - p) / (abs(sales) + abs(p) + 1e-8)) AS smape_eps
FROM segments GROUP BY ALL
