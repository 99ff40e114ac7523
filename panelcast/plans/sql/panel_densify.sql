WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
days AS (
    SELECT store_nbr, family,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM history GROUP BY store_nbr, family
)
SELECT id, date, store_nbr, family, sales, if(id IS NULL, 0, onpromotion) AS onpromotion,
       id IS NULL AS is_added
FROM days LEFT JOIN history USING (date, store_nbr, family)
