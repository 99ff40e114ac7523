WITH lines AS (
    SELECT file_id, sep, unnest(string_split(content, chr(10))) AS line,
           generate_subscripts(string_split(content, chr(10)), 1)::INT AS line_nbr
    FROM run_log_files WHERE sep IN (',', ';')
),
split AS (
    SELECT *,
           regexp_extract_all(sep || line, sep || '("([^"]|"")*"|[^"' || sep || ']*)', 1) AS raw,
           list_transform(raw, lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM lines
),
sound AS (
    SELECT * FROM split
    WHERE line = if(sep = ',', array_to_string(raw, ','), array_to_string(raw, ';'))
),
texts AS (
    SELECT file_id, line_nbr,
           nullif(fields[list_position(names, 'project')], '') AS project,
           nullif(fields[list_position(names, 'dataset')], '') AS dataset,
           nullif(fields[list_position(names, 'target')], '') AS target,
           nullif(fields[list_position(names, 'model')], '') AS model,
           nullif(fields[list_position(names, 'model_params')], '') AS model_params,
           nullif(fields[list_position(names, 'cv_splits')], '') AS cv_splits,
           nullif(fields[list_position(names, 'cv_step')], '') AS cv_step,
           nullif(fields[list_position(names, 'cv_horizon')], '') AS cv_horizon,
           nullif(fields[list_position(names, 'holdout_days')], '') AS holdout_days,
           nullif(fields[list_position(names, 'rmse')], '') AS rmse,
           nullif(fields[list_position(names, 'mae')], '') AS mae,
           nullif(fields[list_position(names, 'smape')], '') AS smape,
           nullif(fields[list_position(names, 'git')], '') AS git,
           nullif(fields[list_position(names, 'notes')], '') AS notes,
           nullif(fields[list_position(names, 'cv_log_path')], '') AS cv_log_path,
           nullif(fields[list_position(names, 'timestamp')], '') AS logged_at
    FROM sound JOIN (SELECT file_id, fields AS names FROM sound WHERE line_nbr = 1) USING (file_id)
    WHERE line_nbr > 1 AND line <> '' AND len(fields) <= len(names)
)
SELECT file_id, line_nbr, project, dataset, target, model, model_params,
       try_cast(regexp_extract(COLUMNS(['cv_splits', 'cv_step', 'cv_horizon', 'holdout_days']),
                               '^([+-]?[0-9]+)([.]0+)?$', 1) AS INT),
       try_cast(regexp_extract(COLUMNS(['rmse', 'mae', 'smape']),
                               '^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]{1,2})?$') AS DOUBLE),
       git, notes, cv_log_path,
       try_strptime(regexp_extract(logged_at, '^[0-9-]{10}T[0-9:]{8}$'), '%Y-%m-%dT%H:%M:%S')
           AS logged_at
FROM texts
