WITH recent AS (
    SELECT *, avg(sales) OVER (PARTITION BY family) AS family_mean
    FROM daily_sales
    WHERE NOT isnan(sales) AND date > (SELECT max(date) - 28 FROM daily_sales)
),
families AS (SELECT family, avg(sales) AS family_mean FROM recent GROUP BY family),
stores AS (
    SELECT store_nbr, if(sum(family_mean) > 0, sum(sales) / sum(family_mean), 1) AS factor
    FROM recent GROUP BY store_nbr
),
weekdays AS (
    SELECT isodow(date) AS dow, avg(sales) / (SELECT avg(sales) FROM recent) AS lift
    FROM recent WHERE (SELECT avg(sales) FROM recent) > 0 GROUP BY dow
),
unknown AS (FROM future_days ANTI JOIN recent USING (store_nbr, family))
SELECT id, date, store_nbr, family,
       family_mean IS NULL AS is_new_family,
       factor IS NULL AS is_new_store,
       coalesce(family_mean, (SELECT avg(sales) FROM recent), 0) AS level,
       coalesce(factor, 1) AS store_factor,
       greatest(
           coalesce(family_mean, (SELECT avg(sales) FROM recent), 0) * store_factor * coalesce(lift, 1),
           0
       ) AS sales
FROM unknown
LEFT JOIN families USING (family)
LEFT JOIN stores USING (store_nbr)
LEFT JOIN weekdays ON dow = isodow(date)
