WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
winners AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales)
    FROM sales_feed
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, store_nbr, family ORDER BY received_at DESC, delivery_id DESC) = 1
),
merged AS (
    SELECT date, store_nbr, family, sales, onpromotion
    FROM history ANTI JOIN winners USING (date, store_nbr, family)
    UNION ALL
    SELECT date, store_nbr, family, sales, onpromotion FROM winners
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) AS age
    FROM merged
)
SELECT store_nbr, family, max(date) AS last_date,
       max(sales) FILTER (age = 1) AS lag_1,
       max(sales) FILTER (age = 7) AS lag_7,
       if(count(sales) FILTER (age <= 7) = 7, avg(sales) FILTER (age <= 7), NULL) AS rmean_7,
       if(count(sales) FILTER (age <= 7) = 7, stddev(sales) FILTER (age <= 7), NULL) AS rstd_7,
       if(count(sales) FILTER (age <= 28) = 28, avg(sales) FILTER (age <= 28), NULL) AS rmean_28,
       (sum(coalesce(onpromotion, 0)) FILTER (age <= 7))::BIGINT AS onpromotion_rsum7
FROM aged GROUP BY store_nbr, family
