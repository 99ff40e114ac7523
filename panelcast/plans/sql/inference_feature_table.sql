WITH stack AS (
    SELECT id, date, store_nbr, family, if(isnan(sales), NULL, sales) AS sales, onpromotion,
           false AS is_future
    FROM daily_sales ANTI JOIN future_days USING (date, store_nbr, family)
    UNION ALL
    SELECT id, date, store_nbr, family, NULL, onpromotion, true FROM future_days
),
prices AS (
    SELECT DISTINCT date, if(isnan(dcoilwtico), NULL, dcoilwtico) AS price FROM oil_prices
),
neighbours AS (
    SELECT *,
           last_value(price IGNORE NULLS) OVER earlier AS y0,
           max(if(price IS NULL, NULL, x)) OVER earlier AS x0,
           first_value(price IGNORE NULLS) OVER later AS y1,
           min(if(price IS NULL, NULL, x)) OVER later AS x1
    FROM (SELECT *, row_number() OVER (ORDER BY date) AS x FROM prices)
    WINDOW series AS (ORDER BY date),
           earlier AS (series ROWS UNBOUNDED PRECEDING),
           later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
oil AS (
    SELECT date, coalesce(price, y0 + (y1 - y0) * (x - x0) / (x1 - x0), y0, y1) AS dcoilwtico
    FROM neighbours
),
stores AS (
    SELECT store_nbr, date,
           if(count(level) OVER w7 = 7, avg(level) OVER w7, NULL) AS store_nbr_7_mean,
           if(count(level) OVER w28 = 28, avg(level) OVER w28, NULL) AS store_nbr_28_mean,
           avg(level) OVER w7 AS store_7_mean
    FROM (SELECT store_nbr, date, avg(sales) AS level FROM stack GROUP BY ALL)
    WINDOW store AS (PARTITION BY store_nbr ORDER BY date),
           w7 AS (store ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w28 AS (store ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
features AS (
    SELECT id, date, store_nbr, family, is_future, sales, promoted AS onpromotion,
           (isodow(date) - 1)::INT AS dow,
           day(date)::INT AS dom,
           week(date)::INT AS week,
           month(date)::INT AS month,
           year(date)::INT AS year,
           (isodow(date) >= 6)::INT AS is_weekend,
           (day(date) = 1)::INT AS is_month_start,
           (day(date + 1) = 1)::INT AS is_month_end,
           dcoilwtico,
           coalesce(transactions, 0) AS transactions,
           (date IN (SELECT date FROM holiday_events))::INT AS is_holiday,
           lag(sales, 1) OVER series AS lag_1,
           lag(sales, 7) OVER series AS lag_7,
           lag(sales, 14) OVER series AS lag_14,
           lag(sales, 28) OVER series AS lag_28,
           lag(sales, 56) OVER series AS lag_56,
           lag(sales, 84) OVER series AS lag_84,
           if(count(sales) OVER w7 = 7, avg(sales) OVER w7, NULL) AS rmean_7,
           if(count(sales) OVER w7 = 7, stddev_samp(sales) OVER w7, NULL) AS rstd_7,
           if(count(sales) OVER w28 = 28, avg(sales) OVER w28, NULL) AS rmean_28,
           if(count(sales) OVER w28 = 28, stddev_samp(sales) OVER w28, NULL) AS rstd_28,
           if(count(sales) OVER w56 = 56, avg(sales) OVER w56, NULL) AS rmean_56,
           if(count(sales) OVER w56 = 56, stddev_samp(sales) OVER w56, NULL) AS rstd_56,
           store_nbr_7_mean, store_nbr_28_mean,
           rmean_7 AS store_nbr_family_7_mean, rstd_7 AS store_nbr_family_7_std,
           rmean_28 AS store_nbr_family_28_mean, rstd_28 AS store_nbr_family_28_std,
           store_7_mean,
           avg(sales) OVER w7 AS store_family_7_mean,
           avg(sales) OVER w28 AS store_family_28_mean,
           stddev_samp(sales) OVER w7 AS store_family_7_std,
           (sales - store_family_7_mean) / (coalesce(store_family_7_std, 0) + 1e-6) AS sf_zscore,
           lag(promoted, 1) OVER series AS onpromotion_lag1,
           lag(promoted, 7) OVER series AS onpromotion_lag7,
           (sum(promoted) OVER w7)::BIGINT AS onpromotion_rsum7,
           avg(promoted) OVER w28 AS onpromotion_rmean28,
           (date + 1 IN (SELECT date FROM holiday_events))::INT AS is_preholiday_1,
           (date - 1 IN (SELECT date FROM holiday_events))::INT AS is_postholiday_1,
           rmean_7 * promoted AS int_rmean7_onpromo,
           (isodow(date) = 5 AND day(date + 1) = 1)::INT AS is_friday_month_end
    FROM (SELECT *, coalesce(onpromotion, 0) AS promoted FROM stack)
    JOIN stores USING (store_nbr, date)
    LEFT JOIN oil USING (date)
    LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (date, store_nbr)
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date),
           w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
           w56 AS (series ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
),
vocabulary AS (
    SELECT family, (row_number() OVER (ORDER BY family) - 1)::INT AS code
    FROM (SELECT DISTINCT family FROM stack WHERE NOT is_future)
),
coded AS (
    SELECT * FROM features LEFT JOIN vocabulary USING (family) WHERE is_future
)
SELECT id, date, store_nbr, family, coalesce(code, -1) AS family_code,
       coalesce(COLUMNS(* EXCLUDE (id, date, store_nbr, family, code, is_future, sales)), 0)
FROM coded
