WITH folds AS (
    SELECT fold, latest - 7 * (4 - fold) AS val_end, val_end - 7 AS train_end
    FROM (SELECT max(date) AS latest, unnest([1, 2, 3, 4]) AS fold FROM daily_sales)
)
SELECT fold, train_end, val_end, id, date, if(date <= train_end, 'train', 'validation') AS role
FROM daily_sales JOIN folds ON date <= val_end
