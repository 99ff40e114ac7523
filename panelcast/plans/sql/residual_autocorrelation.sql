WITH scored AS (
    SELECT date, store_nbr, family,
           sales - (0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm) AS residual
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
asked AS (SELECT *, unnest([1, 2, 7, 14]) AS days FROM scored),
paired AS (
    SELECT asked.family, days, earlier.residual AS x, if(x IS NULL, NULL, asked.residual) AS y
    FROM asked LEFT JOIN scored AS earlier
      ON earlier.store_nbr = asked.store_nbr AND earlier.family = asked.family
     AND earlier.date = asked.date - days
)
SELECT family, 'day_lag_' || days AS lag, count(x) AS n_rows,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM paired GROUP BY family, days
