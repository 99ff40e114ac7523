WITH scored AS (
    SELECT *, 0.65::DOUBLE * pred_xgb + 0.35::DOUBLE * pred_lgbm AS p
    FROM daily_sales JOIN (SELECT DISTINCT * FROM member_predictions) USING (id)
    WHERE NOT isnan(sales + pred_xgb + pred_lgbm)
),
extremes AS (
    SELECT min(sales - p) AS low, max(sales - p) AS high FROM scored HAVING count(*) > 0
),
numbered AS (
    SELECT unnest(range(1, 41))::INT AS bin,
           if(low = high, low - 0.5, low) AS lo, if(low = high, high + 0.5, high) AS hi
    FROM extremes
),
bins AS (
    SELECT bin, lo + (bin - 1) * (hi - lo) / 40 AS bin_lo, lo + bin * (hi - lo) / 40 AS bin_hi
    FROM numbered
)
SELECT bin, bin_lo, bin_hi, count(id) AS n_rows
FROM bins LEFT JOIN scored ON sales - p >= bin_lo AND (sales - p < bin_hi OR bin = 40)
GROUP BY ALL
