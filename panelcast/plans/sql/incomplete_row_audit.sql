WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
reasons AS (
    SELECT family, CASE
        WHEN sales IS NULL THEN 'no_sales'
        WHEN date NOT IN (SELECT date FROM oil_prices)
             OR NOT EXISTS (FROM oil_prices WHERE NOT isnan(dcoilwtico)) THEN 'no_oil'
        WHEN row_number() OVER series <= 84 THEN 'short_history'
        WHEN count(sales) OVER w56 < 56 OR lag(sales, 84) OVER series IS NULL THEN 'null_in_history'
        ELSE 'usable' END AS reason
    FROM history
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
           w56 AS (series ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
)
SELECT family, reason, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY family) AS share
FROM reasons GROUP BY family, reason
