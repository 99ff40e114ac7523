WITH attempts AS (
    SELECT DISTINCT *, list_avg(fold_smape) AS score,
           coalesce(status = 'complete' AND len(fold_smape) = 4 AND list_count(fold_smape) = 4
                    AND NOT isnan(score), false) AS finished
    FROM tuning_trials
)
SELECT study_id, trial_id, trial_nbr, score, n_estimators, max_depth, learning_rate,
       min_child_weight, subsample, colsample_bytree, count(*) OVER study AS n_finished
FROM attempts WHERE finished
WINDOW study AS (PARTITION BY study_id)
QUALIFY row_number() OVER (study ORDER BY round(score, 6), trial_nbr, trial_id) = 1
