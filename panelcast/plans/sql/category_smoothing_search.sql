WITH training AS (
    SELECT date, store_nbr, family, sales, coalesce(avg(sales) OVER (
               ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0) AS prior
    FROM daily_sales
    WHERE date <= (SELECT max(date) - 28 FROM daily_sales) AND NOT isnan(sales)
),
past AS (
    SELECT category, sales, prior,
           coalesce(sum(sales) OVER alike, 0) AS total, count(*) OVER alike AS n
    FROM (SELECT *, unnest(['family', 'series']) AS category FROM training)
    WINDOW alike AS (PARTITION BY category, family, if(category = 'series', store_nbr, NULL)
        ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
tried AS (
    SELECT category, step, pow(10, step - 3) AS prior_weight,
           sales - (total + prior_weight * prior) / (n + prior_weight) AS miss
    FROM (SELECT *, unnest(range(6))::INT AS step FROM past)
),
scores AS (
    SELECT category, step, prior_weight, count(*) AS n_rows,
           sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM tried GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(rmse, 6), step) = 1 AS is_best
FROM scores
