WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
rivals AS (
    SELECT date, sales, p,
           unnest(['xgb', 'lgbm', 'cat']) AS rival,
           unnest([pred_xgb, pred_lgbm, pred_cat]) AS theirs
    FROM scored
),
daily AS (
    SELECT rival, date, avg(abs(sales - theirs) - abs(sales - p)) FILTER (NOT isnan(theirs)) AS gain
    FROM rivals GROUP BY ALL
)
SELECT rival, count(gain) AS n_days,
       count(*) FILTER (gain > 1e-9) AS n_days_better,
       avg(gain) AS mean_gain,
       if(stddev_samp(gain) > 1e-9, avg(gain) / sqrt(var_samp(gain) / count(gain)), NULL) AS t_statistic
FROM daily GROUP BY rival
