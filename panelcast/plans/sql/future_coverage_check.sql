WITH stack AS (
    SELECT id, date, store_nbr, family, if(isnan(sales), NULL, sales) AS sales, onpromotion,
           false AS is_future
    FROM daily_sales ANTI JOIN future_days USING (date, store_nbr, family)
    UNION ALL
    SELECT id, date, store_nbr, family, NULL, onpromotion, true FROM future_days
)
SELECT store_nbr, family, count(*) FILTER (NOT is_future) AS n_history,
       count(*) FILTER (is_future) AS n_future,
       max(date) FILTER (NOT is_future) AS last_history_date,
       CASE WHEN n_history = 0 THEN 'new' WHEN n_future = 0 THEN 'ended'
            ELSE 'continuing' END AS status,
       store_nbr NOT IN (SELECT store_nbr FROM stack WHERE NOT is_future) AS unseen_store,
       family NOT IN (SELECT family FROM stack WHERE NOT is_future) AS unseen_family
FROM stack GROUP BY store_nbr, family
