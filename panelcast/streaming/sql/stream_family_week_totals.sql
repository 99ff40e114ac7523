WITH winners AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales)
    FROM sales_feed
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, store_nbr, family ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT date_trunc('week', date)::DATE AS week_start, family, count(*) AS n_rows,
       count(sales) AS n_known, sum(sales) AS total_sales
FROM winners GROUP BY ALL
