WITH roles AS (
    SELECT if(date <= (SELECT max(date) - 28 FROM daily_sales), 'train', 'holdout') AS role,
           id, family
    FROM daily_sales
    UNION ALL
    SELECT 'future', id, family FROM future_days
),
vocabulary AS (
    SELECT family, (row_number() OVER (ORDER BY family) - 1)::INT AS code
    FROM (SELECT DISTINCT family FROM roles WHERE role = 'train')
)
SELECT role, id, family, coalesce(code, -1) AS family_code
FROM roles LEFT JOIN vocabulary USING (family)
