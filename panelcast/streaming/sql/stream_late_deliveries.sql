WITH deliveries AS (
    SELECT DISTINCT delivery_id, store_nbr, received_at::DATE AS received_date,
           received_at::DATE - date AS delay
    FROM sales_feed WHERE date IS NOT NULL AND store_nbr IS NOT NULL
)
SELECT store_nbr, received_date, count(*) AS n_deliveries, count(*) FILTER (delay > 1) AS n_late,
       max(delay)::INT AS max_delay_days
FROM deliveries GROUP BY ALL
