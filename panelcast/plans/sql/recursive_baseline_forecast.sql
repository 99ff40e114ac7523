WITH RECURSIVE stack AS (
    SELECT id, date, store_nbr, family, if(isnan(sales), NULL, sales) AS sales, onpromotion,
           false AS is_future
    FROM daily_sales ANTI JOIN future_days USING (date, store_nbr, family)
    UNION ALL
    SELECT id, date, store_nbr, family, NULL, onpromotion, true FROM future_days
),
numbered AS (
    SELECT *, row_number() OVER series AS position, count(*) FILTER (is_future) OVER series AS step
    FROM stack
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
),
walk(store_nbr, family, position, week) AS (
    SELECT DISTINCT store_nbr, family, 0::BIGINT, []::DOUBLE[] FROM future_days
    UNION ALL
    SELECT walk.store_nbr, walk.family, numbered.position,
           list_prepend(if(is_future, greatest(coalesce(list_avg(week), 0), 0), numbered.sales),
                        week)[1:7]
    FROM walk JOIN numbered ON numbered.store_nbr = walk.store_nbr AND numbered.family = walk.family
        AND numbered.position = walk.position + 1
)
SELECT id, date, store_nbr, family, step::INT AS step, week[1] AS sales
FROM numbered JOIN walk USING (store_nbr, family, position) WHERE is_future
