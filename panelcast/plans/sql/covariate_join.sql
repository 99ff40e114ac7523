WITH prices AS (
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
)
SELECT id, date, store_nbr, dcoilwtico, coalesce(transactions, 0) AS transactions,
       (date IN (SELECT date FROM holiday_events))::INT AS is_holiday
FROM daily_sales
LEFT JOIN oil USING (date)
LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (date, store_nbr)
