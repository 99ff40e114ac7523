WITH runs AS (
    SELECT DISTINCT *,
           if(isnan(model_params.learning_rate), NULL, model_params.learning_rate) AS rate,
           if(isnan(model_params.subsample), NULL, model_params.subsample) AS share
    FROM run_records
)
SELECT run_id, project, model,
       if(model_params IS NULL, NULL, '{' || concat_ws(',',
           '"n_estimators":' || model_params.n_estimators,
           '"max_depth":' || model_params.max_depth,
           '"learning_rate":' || rate,
           '"subsample":' || share) || '}') AS model_params,
       runs.model_params.n_estimators, rate AS learning_rate, holdout_days, cv_splits,
       if(isnan(rmse), NULL, rmse) AS rmse, if(isnan(mae), NULL, mae) AS mae,
       if(isnan(smape), NULL, smape) AS smape, git, notes, cv_log_path
FROM runs
