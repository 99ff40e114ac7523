WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
segments AS (
    SELECT sales - p AS residual, unnest(['family', 'store', 'series']) AS dimension,
           unnest([NULL, store_nbr, store_nbr]) AS store_nbr,
           unnest([family, NULL, family]) AS family
    FROM scored
),
scores AS (
    SELECT dimension, store_nbr, family, count(*) AS n_rows, unnest(['mae', 'bias']) AS measure,
           unnest([avg(abs(residual)), avg(residual)]) AS score
    FROM segments GROUP BY dimension, store_nbr, family
)
SELECT dimension, measure, (row_number() OVER worst_first)::INT AS place, store_nbr, family,
       n_rows, score
FROM scores
WINDOW worst_first AS (
    PARTITION BY dimension, measure ORDER BY round(score, 6) DESC, store_nbr, family)
QUALIFY place <= 10
