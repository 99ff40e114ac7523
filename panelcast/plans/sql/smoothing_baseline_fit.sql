WITH series AS (
    SELECT store_nbr, family, count(*) AS n_known, list([sales, 0] ORDER BY date) AS points
    FROM daily_sales WHERE NOT isnan(sales) GROUP BY ALL HAVING count(*) >= 2
),
fits AS (
    SELECT store_nbr, family, n_known, alpha,
           list_reduce(points, lambda state, y: [
               alpha * y[1] + (1 - alpha) * state[1],
               state[2] + (y[1] - state[1]) * (y[1] - state[1])]) AS final
    FROM (SELECT *, unnest(range(1, 10)) / 10 AS alpha FROM series)
)
SELECT store_nbr, family, n_known, alpha, sqrt(final[2] / (n_known - 1)) AS rmse, final[1] AS level
FROM fits
QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY round(rmse, 6), alpha) = 1
