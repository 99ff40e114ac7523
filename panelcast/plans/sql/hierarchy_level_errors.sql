WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
cells AS (
    SELECT 'series' AS level, sum(sales) AS sales, sum(p) AS p
    FROM scored GROUP BY date, store_nbr, family
    UNION ALL SELECT 'store', sum(sales), sum(p) FROM scored GROUP BY date, store_nbr
    UNION ALL SELECT 'family', sum(sales), sum(p) FROM scored GROUP BY date, family
    UNION ALL SELECT 'total', sum(sales), sum(p) FROM scored GROUP BY date
)
SELECT level, count(*) AS n_cells,
       sqrt(avg((sales - p) * (sales - p))) AS rmse,
       avg(abs(sales - p)) AS mae,
       100 * avg(2 * abs(sales - p) / (abs(sales) + abs(p) + 1e-8)) AS smape_eps
FROM cells GROUP BY level
