WITH winners AS (
    FROM sales_feed
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, store_nbr, family ORDER BY received_at DESC, delivery_id DESC) = 1
),
merged AS (
    SELECT store_nbr, family, if(w.delivery_id IS NULL, h.sales, w.sales) AS sales
    FROM daily_sales AS h FULL JOIN winners AS w USING (date, store_nbr, family)
),
known AS (
    FROM merged WHERE NOT isnan(sales)
)
SELECT if(grouping(store_nbr) = 1, 'family', 'series') AS category, family, store_nbr,
       count(*) AS n_rows, (sum(sales) + (SELECT avg(sales) FROM known)) / (count(*) + 1) AS code
FROM known
GROUP BY GROUPING SETS ((family), (store_nbr, family))
