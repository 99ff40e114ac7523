WITH selling AS (
    SELECT store_nbr, date, sum(sales) AS total
    FROM daily_sales WHERE sales > 0 AND NOT isnan(sales) GROUP BY ALL
),
calendar AS (
    SELECT store_nbr,
           unnest(generate_series(min(date), (SELECT max(date) FROM daily_sales), INTERVAL 1 DAY))::DATE AS date
    FROM selling GROUP BY store_nbr
),
closed AS (
    SELECT *, date - row_number() OVER (PARTITION BY store_nbr ORDER BY date)::INT AS spell
    FROM calendar ANTI JOIN selling USING (store_nbr, date)
),
spells AS (
    SELECT store_nbr, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
    FROM closed GROUP BY store_nbr, spell
)
SELECT store_nbr, first_date, last_date,
       last_date = (SELECT max(date) FROM daily_sales) AS is_ongoing,
       n_days,
       n_days * (
           SELECT avg(total) FROM (
               SELECT total FROM selling
               WHERE selling.store_nbr = spells.store_nbr AND selling.date < first_date
               ORDER BY selling.date DESC LIMIT 28
           )
       ) AS missed_sales
FROM spells
