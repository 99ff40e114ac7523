WITH roles AS (
    SELECT if(date <= (SELECT max(date) - 28 FROM daily_sales), 'train', 'holdout') AS role,
           id, date, store_nbr, family, sales
    FROM daily_sales
    UNION ALL
    SELECT 'future', id, date, store_nbr, family, NULL FROM future_days
),
past AS (
    SELECT *, coalesce(avg(taught) OVER overall, 0) AS prior,
           coalesce(sum(taught) OVER of_family, 0) AS family_sum,
           count(taught) OVER of_family AS family_count,
           coalesce(sum(taught) OVER of_series, 0) AS series_sum,
           count(taught) OVER of_series AS series_count
    FROM (SELECT *, if(role = 'train' AND NOT isnan(sales), sales, NULL) AS taught FROM roles)
    WINDOW overall AS (
               ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           of_family AS (PARTITION BY family
               ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           of_series AS (PARTITION BY store_nbr, family
               ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT role, id, date, store_nbr, family, prior,
       (family_sum + prior) / (family_count + 1) AS family_stat,
       (series_sum + prior) / (series_count + 1) AS series_stat
FROM past
