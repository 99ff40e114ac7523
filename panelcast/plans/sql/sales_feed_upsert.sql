WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
winners AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales)
    FROM sales_feed
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, store_nbr, family ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT coalesce(h.id, w.id) AS id, date, store_nbr, family,
       if(w.delivery_id IS NULL, h.sales, w.sales) AS sales,
       if(w.delivery_id IS NULL, h.onpromotion, w.onpromotion) AS onpromotion,
       CASE WHEN w.delivery_id IS NULL THEN 'kept' WHEN h.id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM history AS h FULL JOIN winners AS w USING (date, store_nbr, family)
