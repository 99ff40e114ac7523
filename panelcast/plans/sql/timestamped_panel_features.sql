WITH readings AS (
    SELECT DISTINCT event_id, ts, event_type, if(isnan(value), NULL, value) AS value
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
),
placed AS (
    SELECT *,
           if(event_type = 'purchase', value, NULL) AS y,
           row_number() OVER (
               ORDER BY ts, event_id NULLS FIRST, event_type, value NULLS FIRST
           ) AS x
    FROM readings
),
neighbours AS (
    SELECT *,
           last_value(y IGNORE NULLS) OVER earlier AS y0,
           max(if(y IS NULL, NULL, x)) OVER earlier AS x0,
           first_value(y IGNORE NULLS) OVER later AS y1,
           min(if(y IS NULL, NULL, x)) OVER later AS x1
    FROM placed
    WINDOW everything AS (ORDER BY x),
           earlier AS (everything ROWS UNBOUNDED PRECEDING),
           later AS (everything ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT event_id, ts, event_type, value,
       lag(value, 1) OVER series AS lag_1,
       lag(value, 7) OVER series AS lag_7,
       lag(value, 14) OVER series AS lag_14,
       lag(value, 28) OVER series AS lag_28,
       lag(value, 56) OVER series AS lag_56,
       lag(value, 84) OVER series AS lag_84,
       if(count(value) OVER w7 = 7, avg(value) OVER w7, NULL) AS rmean_7,
       if(count(value) OVER w7 = 7, stddev_samp(value) OVER w7, NULL) AS rstd_7,
       if(count(value) OVER w28 = 28, avg(value) OVER w28, NULL) AS rmean_28,
       if(count(value) OVER w28 = 28, stddev_samp(value) OVER w28, NULL) AS rstd_28,
       if(count(value) OVER w56 = 56, avg(value) OVER w56, NULL) AS rmean_56,
       if(count(value) OVER w56 = 56, stddev_samp(value) OVER w56, NULL) AS rstd_56,
       coalesce(y, y0 + (y1 - y0) * (x - x0) / (x1 - x0), y0, y1) AS purchase_value
FROM neighbours
WINDOW series AS (PARTITION BY event_type ORDER BY x),
       w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
       w56 AS (series ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
