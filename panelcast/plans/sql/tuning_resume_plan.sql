WITH attempts AS (
    SELECT DISTINCT *, list_avg(fold_smape) AS score,
           coalesce(status = 'complete' AND len(fold_smape) = 4 AND list_count(fold_smape) = 4
                    AND NOT isnan(score), false) AS finished
    FROM tuning_trials
),
planned AS (
    SELECT study_id, unnest(range(30))::INT AS trial_nbr
    FROM (SELECT DISTINCT study_id FROM attempts)
)
SELECT study_id, trial_nbr, count(trial_id) AS n_attempts
FROM planned LEFT JOIN attempts USING (study_id, trial_nbr)
GROUP BY ALL HAVING count(*) FILTER (finished) = 0
