"""Jobs that build the full training and inference feature tables, or individual feature groups."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, struct, when

from panelcast.functions.calendar import calendar_fields
from panelcast.functions.values import replace_nan_with_null
from panelcast.operators import features
from panelcast.operators.checks import require_non_null, require_unique_days
from panelcast.operators.covariates import CovariateTables
from panelcast.operators.encoding import Vocabulary, require_numeric
from panelcast.operators.feed import build_point_in_time_features
from panelcast.operators.groups import add_group_features, build_group_features
from panelcast.operators.long_series import (
    add_trailing_in_blocks,
    interpolate_globally,
    resample,
)
from panelcast.operators.splits import IS_FUTURE
from panelcast.operators.windows import (
    Trailing,
    add_trailing_features,
    build_day_lags,
    build_day_range_window,
    lags,
    build_rolling_features,
)
from panelcast.run import Run
from panelcast.settings import GroupSpec, SettingsSource
from panelcast.sources.reading import CATALOG_PREFIX, read_csv
from panelcast.sources.tables import (
    COMPRESSION_OPTIONS,
    is_csv,
    write_bucketed,
    write_table,
)
from panelcast.threads import run_concurrently

SHORT_WINDOWS = (7, 28)

_log = logging.getLogger(__name__)


def series_features(run: Run, column: str) -> list[Trailing]:
    """Return the configured lag and rolling feature definitions for a column."""
    spec = run.settings.features
    return lags(column, spec.lags) + build_rolling_features(
        column, spec.rolling_windows, spec.rolling_stats
    )


def training_features(run: Run, exit_stack: ExitStack | None = None) -> DataFrame:
    """Build the history's complete feature rows. Fails if a series has duplicate dates.

    ``exit_stack`` is passed to ``build_features`` as ``storage``.
    """
    history_df = run.history
    panel = run.panel
    spec = run.settings.features
    _, features_df = run_concurrently(
        run.spark,
        lambda: require_unique_days(history_df, panel),
        lambda: features.build_features(
            history_df, panel, spec, run.sides, complete_only=True, storage=exit_stack
        ),
    )
    return features_df


def build_future_features(
    run: Run, combined_df: DataFrame, origin: dt.date
) -> DataFrame:
    """Build the training features for the future rows of ``combined_df``, filling nulls with 0."""
    panel, spec = run.panel, run.settings.features
    features_df = features.build_features(
        combined_df, panel, spec, run.sides, after=origin
    )
    return features.fill_incomplete(
        features_df.filter(IS_FUTURE).drop(IS_FUTURE, panel.target), panel
    )


def training_feature_table(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Build every configured feature and write the complete rows to ``training_features/``.

    If ``features.table_path`` points to that table, model jobs read it instead of rebuilding it.
    """
    run = Run(spark, data_dir, settings)
    return write_table(
        training_features(run), run.output("training_features"), COMPRESSION_OPTIONS
    )


def inference_feature_table(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Build zero-filled, encoded features for the rows to be forecast.

    Windows extend back into the history. A lag that refers to a future row is unknown and set to 0.
    """
    run = Run(spark, data_dir, settings)
    panel, combined_df = run.panel, run.stack
    vocabulary, future_df = run_concurrently(
        spark,
        lambda: Vocabulary.learn(combined_df.filter(~col(IS_FUTURE)), panel.family),
        lambda: build_future_features(run, combined_df, run.origin),
    )
    encoded_df = vocabulary.encode(future_df)
    input_cols = features.model_inputs(encoded_df.drop(panel.family), panel)
    require_numeric(encoded_df, input_cols)
    require_non_null(encoded_df, input_cols)
    leading_cols = [panel.row_id, *panel.row_key, vocabulary.code]
    return encoded_df.select(*dict.fromkeys([*leading_cols, *encoded_df.columns]))


def transactions_panel_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Build features for daily store transactions by remapping the panel's column roles.

    The ``transactions`` settings define the columns and windows. Feature groups that require a
    family or promotion column are skipped, as this panel has neither.
    """
    run = Run(spark, data_dir, settings)
    txn_spec = run.settings.transactions
    panel = replace(
        run.panel,
        keys=txn_spec.id_cols,
        date=txn_spec.date_col,
        target=txn_spec.target_col,
    )
    spec = replace(
        run.settings.features,
        lags=txn_spec.lags,
        rolling_windows=txn_spec.rolling_windows,
    )
    spec = replace(spec, group_aggregates=(), add_recent_levels=False, exclude=())
    covariate_tables = CovariateTables()
    if spec.use_holidays:
        covariate_tables = CovariateTables(
            holidays=run.holidays.withColumnRenamed(run.panel.date, panel.date)
        )
    transactions_df = run.transactions.dropDuplicates(panel.row_key)
    features_df = features.build_features(
        transactions_df, panel, spec, covariate_tables
    )
    trailing_features = lags(panel.target, txn_spec.lags)
    trailing_features += build_rolling_features(
        panel.target, txn_spec.rolling_windows, spec.rolling_stats
    )
    output_cols = [
        *panel.row_key,
        panel.target,
        "dow",
        "is_holiday",
        *_get_feature_names(trailing_features),
    ]
    return features_df.select(
        *[name for name in output_cols if name in features_df.columns]
    )


def timestamped_panel_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Build lags, rolling statistics and a shared covariate for a panel finer than days.

    The ``events`` settings name its table, columns and frequency. Rows without a time or key are
    ignored, and repeated ones count once. Rows of equal time go by id, keys and target. A series
    may hold most of the table. The covariate series' known values are interpolated over all rows
    by position, into a column such as ``purchase_value``.
    """
    run = Run(spark, data_dir, settings)
    spec = run.settings.events
    panel = run.settings.events.panel
    columns = [panel.row_id, *panel.row_key, panel.target]
    if is_csv(spec.path):
        column_types = {
            panel.row_id: "bigint",
            panel.date: "timestamp_ntz",
            panel.target: "double",
        }
        df = read_csv(spark, run.input(spec.path), column_types)
    else:
        df = run.table(spec.path)
    df = (
        replace_nan_with_null(df.select(*columns))
        .dropna(subset=panel.row_key)
        .distinct()
    )
    if spec.period:
        df = resample(df, panel, spec.period)

    covariate_cols = (
        ["_".join(map(str, [*spec.covariate, panel.target]))] if spec.covariate else []
    )
    for name in covariate_cols:
        is_source = struct(*panel.keys) == struct(*map(lit, spec.covariate))
        df = df.withColumn(name, when(is_source, col(panel.target)))
        df = interpolate_globally(
            df, [panel.date, panel.row_id, *panel.keys, panel.target], name
        )
    trailing_features = series_features(run, panel.target)
    order_cols = [panel.date, panel.row_id, panel.target]
    features_df = add_trailing_in_blocks(
        df.select(*columns, *covariate_cols), panel.keys, order_cols, trailing_features
    )
    return features_df.select(
        *columns, *_get_feature_names(trailing_features), *covariate_cols
    )


def bucketed_series_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Write the history bucketed by series, then build lag and rolling features without a shuffle.

    The table is registered in the catalog as ``data.bucketed_table``, which must not already exist.
    Set ``data.train_path`` to ``table:<that name>`` so that later jobs avoid the shuffle by series.
    """
    run = Run(spark, data_dir, settings)
    data_spec = run.settings.data
    table_name = data_spec.bucketed_table or f"sales_by_series_{uuid4().hex}"
    n_buckets = data_spec.buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_bucketed(
        run.history,
        run.panel,
        table_name,
        run.output(f"bucketed/{table_name}"),
        n_buckets,
    )
    _log.info("the bucketed history is %s%s", CATALOG_PREFIX, table_name)
    bucketed_run = run.with_settings(
        data=replace(data_spec, train_path=f"{CATALOG_PREFIX}{table_name}")
    )
    return _compute_series_features(
        bucketed_run, series_features(run, run.panel.target)
    )


def calendar_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add calendar fields and the weekend, month-start, month-end and Friday month-end flags."""
    run = Run(spark, data_dir, settings)
    fields = calendar_fields(run.panel.date)
    df = run.history.select(run.panel.row_id, run.panel.date)
    return df.withColumns(fields | features.build_interactions(fields, run.panel))


def sales_lags(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add row-based sales lags for each series. Missing dates don't count towards the offset."""
    run = Run(spark, data_dir, settings)
    return _compute_series_features(
        run, lags(run.panel.target, run.settings.features.lags)
    )


def rolling_mean_std(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add the mean and sample standard deviation of each series' preceding rows, if none is missing."""
    run = Run(spark, data_dir, settings)
    windows = run.settings.features.rolling_windows
    return _compute_series_features(
        run, build_rolling_features(run.panel.target, windows, ("mean", "std"))
    )


def rolling_median_min_max(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add the exact median, min and max of each series' preceding rows, if none is missing."""
    run = Run(spark, data_dir, settings)
    windows = run.settings.features.rolling_windows
    return _compute_series_features(
        run, build_rolling_features(run.panel.target, windows, ("median", "min", "max"))
    )


def calendar_day_windows(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add lags and rolling means over calendar days, so that date gaps don't misalign weekdays."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    columns = build_day_lags(panel, run.settings.features.lags)
    for days in SHORT_WINDOWS:
        window = build_day_range_window(panel, days, 1)
        columns[f"n_known_{days}"] = count(panel.target).over(window)
        columns[f"day_mean_{days}"] = avg(panel.target).over(window)
    return run.history.withColumns(columns).select(panel.row_id, *columns)


def horizon_safe_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add sales features to future rows, lagged enough to be available over the whole horizon.

    The forecast horizon is assumed to equal the holdout length.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    horizon = run.settings.data.holdout_days
    future_df = run.future.select(panel.row_id, *panel.row_key)
    return features.add_horizon_safe_features(
        future_df, run.history, panel, horizon
    ).drop(*panel.row_key)


def point_in_time_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Build lag and rolling features for each future date using only data received by that date.

    This prevents backtest leakage from late-arriving rows and corrections, which would not have
    been available at forecast time.
    """
    run = Run(spark, data_dir, settings)
    panel, spec = run.panel, run.settings.features
    trailing_features = lags(panel.target, spec.lags)
    trailing_features += build_rolling_features(
        panel.target, spec.rolling_windows, ("mean", "std")
    )
    return build_point_in_time_features(
        run.future, run.history, run.feed, panel, trailing_features
    )


def series_zscores(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Compute the z-score of each day's sales relative to the series' previous week."""
    run = Run(spark, data_dir, settings)
    level_features = features.build_series_level_features(run.panel)
    return add_trailing_features(run.history, run.panel, level_features).select(
        run.panel.row_id,
        *_get_feature_names(level_features),
        features.compute_series_zscore(run.panel).alias(features.ZSCORE),
    )


def promotion_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add lagged and rolling promotion counts, and the interaction of promotions with recent sales."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    promo_features = features.build_promotion_features(panel)
    history_df = run.history.withColumn(
        panel.promotion, features.get_promotion_count(panel)
    )
    features_df = add_trailing_features(
        history_df, panel, promo_features + build_rolling_features(panel.target, [7])
    )
    interactions = features.build_interactions(features_df.columns, panel)
    return features_df.withColumns(interactions).select(
        panel.row_id,
        panel.promotion,
        *_get_feature_names(promo_features),
        *interactions,
    )


def store_rolling_means(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add store-level rolling means of sales to each row."""
    run = Run(spark, data_dir, settings)
    mean_features = build_group_features(
        run.panel, GroupSpec((run.panel.store,), SHORT_WINDOWS)
    )
    return _compute_group_features(
        run, run.panel.store, [*mean_features, features.store_level(run.panel)]
    )


def family_rolling_stats(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add rolling statistics of each row's product family, computed across all stores."""
    run = Run(spark, data_dir, settings)
    spec = GroupSpec(
        (run.panel.family,), SHORT_WINDOWS, ("mean", "median", "std", "min", "max")
    )
    return _compute_group_features(
        run, run.panel.family, build_group_features(run.panel, spec)
    )


def _get_feature_names(trailing_features: Sequence[Trailing]) -> list[str]:
    return [feature.name for feature in trailing_features]


def _compute_series_features(
    run: Run, trailing_features: Sequence[Trailing]
) -> DataFrame:
    return add_trailing_features(run.history, run.panel, trailing_features).select(
        run.panel.row_id, *_get_feature_names(trailing_features)
    )


def _compute_group_features(
    run: Run, group_col: str, trailing_features: Sequence[Trailing]
) -> DataFrame:
    features_df = add_group_features(
        run.history, run.panel, [group_col], trailing_features
    )
    return features_df.select(
        run.panel.row_id,
        run.panel.date,
        group_col,
        *_get_feature_names(trailing_features),
    )
