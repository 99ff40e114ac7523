"""Experiment tracking jobs that log and query past runs and tuning studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct

from panelcast.operators.experiments import (
    TUNED_PARAMS,
    best_trials,
    leaderboard,
    open_trials,
)
from panelcast.run import Run
from panelcast.settings import SettingsSource, TuningSpec
from panelcast.sources.experiment_log import parse_log_files, read_log_files
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import is_csv, write_json_lines, write_table


def experiment_log_import(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Import legacy CSV logs with varying delimiters and schemas into ``imported_log/``.

    ``data.old_logs_path`` points to a table with one log per row, or to a CSV log, which may have
    multiline quoted fields. Missing files and malformed lines are skipped and never fail the job.
    """
    run = Run(spark, data_dir, settings)
    path = run.settings.data.old_logs_path
    separator = run.settings.data.old_logs_sep
    logs_df = (
        read_log_files(spark, run.input(path), separator)
        if is_csv(path)
        else run.table(path)
    )
    return write_table(
        parse_log_files(logs_df, is_csv(path)), run.output("imported_log")
    )


def experiment_log_append(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Append pending run records to the experiment log, then read back and return the log.

    Holdout runs are appended first, without the fold log column; backtests then add it to the
    schema. Runs that are already logged are skipped.
    """
    run = Run(spark, data_dir, settings)
    log = run.log
    runs_df = run.table(run.settings.data.runs_path).distinct()
    logged_df = log.read()
    if "run_id" in logged_df.columns:
        runs_df = runs_df.join(logged_df.select("run_id"), "run_id", "left_anti")
    is_backtest = col("cv_log_path").isNotNull()
    log.append(runs_df.filter(~is_backtest).drop("cv_log_path"))
    log.append(runs_df.filter(is_backtest))
    params = _parse_logged_params().dropFields("max_depth")
    leading_cols = ["run_id", "project", "model", "model_params"]
    other_cols = [name for name in runs_df.columns if name not in leading_cols]
    return (
        log.read()
        .withColumn("params", params)
        .select(*leading_cols, "params.*", *other_cols)
    )


def experiment_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    from_log: bool = False,
) -> DataFrame:
    """Find the best run for each project, model kind and validation strategy.

    Reads the run records in the data directory or, with ``from_log``, the full experiment log.
    """
    run = Run(spark, data_dir, settings)
    if not from_log:
        return leaderboard(run.table(run.settings.data.runs_path))
    return leaderboard(
        run.log.read().withColumn("model_params", _parse_logged_params())
    )


def tuning_best_trials(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Select the best completed trial of each stored study.

    Writes one JSON line per study to ``best_settings/``, with ``params`` usable in ``model.params``.
    """
    run = Run(spark, data_dir, settings)
    best_trials_df = checkpoint(
        best_trials(run.table(run.settings.data.trials_path), run.settings.cv.splits)
    )
    best_params_df = best_trials_df.select(
        "study_id", struct(*TUNED_PARAMS).alias("params")
    )
    write_json_lines(best_params_df, run.output("best_settings"))
    return best_trials_df


def tuning_resume_plan(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    n_trials: int = TuningSpec.n_trials,
) -> DataFrame:
    """List the pending trials of interrupted studies, with their attempt counts.

    ``n_trials`` is the target number of trials for each stored study.
    """
    run = Run(spark, data_dir, settings)
    return open_trials(
        run.table(run.settings.data.trials_path), run.settings.cv.splits, n_trials
    )


def _parse_logged_params() -> Column:
    """Parse the main hyperparameters from the log's ``model_params`` JSON string."""
    return from_json(
        "model_params", "n_estimators int, max_depth int, learning_rate double"
    )
