WITH history AS (
    SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM daily_sales
),
families AS (
    SELECT date, family,
           if(count(level) OVER w7 = 7, avg(level) OVER w7, NULL) AS family_7_mean,
           if(count(level) OVER w7 = 7, median(level) OVER w7, NULL) AS family_7_med,
           if(count(level) OVER w7 = 7, stddev_samp(level) OVER w7, NULL) AS family_7_std,
           if(count(level) OVER w7 = 7, min(level) OVER w7, NULL) AS family_7_min,
           if(count(level) OVER w7 = 7, max(level) OVER w7, NULL) AS family_7_max,
           if(count(level) OVER w28 = 28, avg(level) OVER w28, NULL) AS family_28_mean,
           if(count(level) OVER w28 = 28, median(level) OVER w28, NULL) AS family_28_med,
           if(count(level) OVER w28 = 28, stddev_samp(level) OVER w28, NULL) AS family_28_std,
           if(count(level) OVER w28 = 28, min(level) OVER w28, NULL) AS family_28_min,
           if(count(level) OVER w28 = 28, max(level) OVER w28, NULL) AS family_28_max
    FROM (SELECT family, date, avg(sales) AS level FROM history GROUP BY ALL)
    WINDOW days AS (PARTITION BY family ORDER BY date),
           w7 AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w28 AS (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT id, families.* FROM history JOIN families USING (family, date)
