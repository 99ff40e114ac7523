WITH dated AS (
    SELECT id, date, store_nbr, family, (SELECT max(date) - 28 FROM daily_sales) AS cutoff
    FROM daily_sales
)
SELECT *, if(date <= cutoff, 'train', 'holdout') AS role FROM dated
