WITH runs AS (
    SELECT DISTINCT project, lower(model) AS model,
           if(cv_log_path IS NULL, 'holdout', 'cv') AS validation, run_id,
           if(isnan(rmse), NULL, rmse) AS rmse, if(isnan(mae), NULL, mae) AS mae, smape,
           model_params.n_estimators, model_params.max_depth,
           if(isnan(model_params.learning_rate), NULL, model_params.learning_rate) AS learning_rate
    FROM run_records WHERE model IS NOT NULL AND NOT isnan(smape)
)
SELECT *, count(*) OVER rivals AS n_runs, avg(smape) OVER rivals AS mean_smape
FROM runs
WINDOW rivals AS (PARTITION BY project, model, validation)
QUALIFY row_number() OVER (rivals ORDER BY smape, run_id) = 1
