"""Jobs that prepare the panel for models: gap filling, time-based splits and input encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, month, weekday

from panelcast.operators.encoding import (
    Vocabulary,
    align_columns,
    load_column_list,
    save_column_list,
)
from panelcast.operators.features import fill_incomplete
from panelcast.operators.gaps import densify, interpolate
from panelcast.operators.splits import assign_folds, get_holdout_role, split_at_cutoff
from panelcast.operators.windows import add_trailing_features, lags
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources.tables import write_table
from panelcast.threads import map_concurrently

SAVED_INPUTS = ("lag_1", "is_holiday", "dow", "store_nbr", "rmean_7", "onpromotion")


def panel_densify(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add rows for missing dates within each series' date range, so that row lags equal day lags."""
    run = Run(spark, data_dir, settings)
    return densify(run.history, run.panel)


def series_gap_interpolation(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Interpolate null sales within each series, so that an outage doesn't null out later windows."""
    run = Run(spark, data_dir, settings)
    filled_df = interpolate(run.history, run.panel.series(), run.panel.target)
    is_filled = ~col("fill").isin("known", "none")
    return filled_df.select(
        run.panel.row_id, run.panel.target, is_filled.alias("is_filled")
    )


def holdout_split(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Split the history at the cutoff date into ``train_rows/`` and ``holdout_rows/``.

    Returns each row's split assignment as ``role``.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    train_df, holdout_df = split_at_cutoff(run.history, panel.date, run.cutoff)
    tables = {
        run.output("train_rows"): train_df,
        run.output("holdout_rows"): holdout_df,
    }
    map_concurrently(spark, lambda path: write_table(tables[path], path), list(tables))
    return run.history.select(
        panel.row_id,
        *panel.row_key,
        lit(run.cutoff).alias("cutoff"),
        get_holdout_role(panel.date, run.cutoff).alias("role"),
    )


def fold_assignment(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """List the training and validation rows of every backtest fold."""
    run = Run(spark, data_dir, settings)
    df = run.history.select(run.panel.row_id, run.panel.date)
    return assign_folds(df, run.panel.date, run.folds)


def encode_families(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Label-encode the family of every row, using a vocabulary fitted on the training rows only.

    A family first seen in holdout or future rows is encoded as -1 and doesn't affect other codes.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    train_df, _ = split_at_cutoff(run.history, panel.date, run.cutoff)
    vocabulary = Vocabulary.learn(train_df, panel.family)
    columns = ["role", panel.row_id, panel.family]
    history_df = run.history.withColumn(
        "role", get_holdout_role(panel.date, run.cutoff)
    ).select(*columns)
    future_df = run.future.withColumn("role", lit("future")).select(*columns)
    return vocabulary.encode(history_df.union(future_df)).select(
        *columns, vocabulary.code
    )


def aligned_model_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    inputs: Sequence[str] = SAVED_INPUTS,
) -> DataFrame:
    """Align a small feature DataFrame to a model's saved input columns, keeping the label separate.

    The column list is saved as ``model_inputs.json``. Missing input columns are filled with 0, and
    unlisted columns are dropped.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    path = run.output("model_inputs.json")
    save_column_list(spark, path, inputs)
    input_cols = load_column_list(spark, path)
    features_df = add_trailing_features(
        run.history, panel, lags(panel.target, [1])
    ).withColumns({"dow": weekday(panel.date), "month": month(panel.date)})
    aligned_df = align_columns(
        fill_incomplete(features_df, panel),
        input_cols,
        keep=[panel.row_id, panel.target],
    )
    return aligned_df.select(
        panel.row_id,
        array(*input_cols).cast("array<double>").alias("features"),
        col(panel.target).alias("label"),
    )
