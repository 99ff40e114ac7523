"""Scoring forecasts against actual values, overall and by segment.

A scored DataFrame is a panel with both a forecast column and the target column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    weekday,
    when,
)

from panelcast.functions.blending import prediction_column
from panelcast.functions.metrics import METRICS, round_for_ranking, build_metric_columns
from panelcast.functions.values import floor_at_zero, explode_variants
from panelcast.operators.lookups import join_lookup
from panelcast.operators.ordering import compute_exact_quantiles, get_top_k
from panelcast.operators.splits import Fold, split_at_cutoff, get_validation_rows
from panelcast.operators.windows import WEEK, Trailing, add_trailing_features
from panelcast.panel import Panel

FOLD_METRICS = ("rmse", "mae", "smape")
REPORT_METRICS = ("n_rows", "bias", "rmse", "mae", "smape_eps")

# Values within this tolerance are treated as equal, to allow for floating-point error.
_TOLERANCE = 1e-9


def join_with_actuals(
    predictions_df: DataFrame, actuals_df: DataFrame, panel: Panel
) -> DataFrame:
    """Join predictions to actuals on the row id.

    Predictions are deduplicated, starting on the map side, so the join key is unique on both sides.
    Ids usually increase over time, so the id range filter prunes most of the history from the scan
    and shuffle.
    """
    filtered_actuals_df = _filter_to_id_range(actuals_df, predictions_df, panel.row_id)
    return filtered_actuals_df.join(
        predictions_df.dropDuplicates([panel.row_id]), panel.row_id
    )


def compare_forecasts(
    scored_df: DataFrame,
    target_col: str,
    forecasts: Mapping[str, Column],
    metric_names: Sequence[str],
    label: str = "model",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the named metrics in a single pass, returning one row per group and forecast."""
    actual = col(target_col)
    summaries = [
        {
            label: forecast_name,
            **{name: METRICS[name](actual, forecast) for name in metric_names},
        }
        for forecast_name, forecast in forecasts.items()
    ]
    return scored_df.groupBy(*group_cols).agg(explode_variants(summaries))


def compute_gain_significance(
    scored_df: DataFrame,
    panel: Panel,
    forecast_col: str,
    baselines: Mapping[str, Column],
) -> DataFrame:
    """Compute the forecast's absolute error reduction against each baseline, and its significance.

    Uses the Diebold-Mariano (1995) test for one-step forecasts. Errors on the same date are
    correlated, so each date is one observation. ``t_statistic`` is null unless daily gains vary.
    """
    actual = col(panel.target)
    forecast_error = F.abs(actual - col(forecast_col))
    daily_gains_df = scored_df.groupBy(panel.date).agg(
        explode_variants(
            {"rival": name, "_gain": avg(F.abs(actual - baseline) - forecast_error)}
            for name, baseline in baselines.items()
        )
    )
    mean = avg("_gain")
    stddev = stddev_samp("_gain")
    num_days = count("_gain")
    return daily_gains_df.groupBy("rival").agg(
        num_days.alias("n_days"),
        count_if(col("_gain") > _TOLERANCE).alias("n_days_better"),
        mean.alias("mean_gain"),
        when(stddev > _TOLERANCE, mean / stddev * sqrt(num_days)).alias("t_statistic"),
    )


def compute_fold_scores(
    scored_df: DataFrame,
    panel: Panel,
    forecasts: Mapping[str, Column],
    folds: Sequence[Fold],
    label: str = "model",
) -> DataFrame:
    """Compute each forecast's ``n_val`` and error metrics for each fold with validation rows."""
    validation_df = get_validation_rows(scored_df, panel.date, folds)
    metric_names = ["n_rows", *FOLD_METRICS]
    group_cols = ["fold", "train_end", "val_end"]
    scores_df = compare_forecasts(
        validation_df, panel.target, forecasts, metric_names, label, group_cols
    )
    return scores_df.withColumnRenamed("n_rows", "n_val")


def add_fold_means(fold_scores_df: DataFrame) -> DataFrame:
    """Add unweighted means across folds (``cv_rmse`` etc.) to a DataFrame with one row per fold."""
    all_folds_window = Window.partitionBy()
    return fold_scores_df.withColumns(
        {f"cv_{m}": avg(m).over(all_folds_window) for m in FOLD_METRICS}
    )


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], label: str, *aggregates: Column
) -> DataFrame:
    """Aggregate several grouping sets in one shuffle; the ``label`` column names each row's set."""
    columns = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )
    label_exprs = []
    for name, level in levels.items():
        grouping_id = sum(
            1 << bit for bit, c in enumerate(reversed(columns)) if c not in level
        )
        label_exprs.append(when(F.grouping_id() == grouping_id, name))
    grouped = df.groupingSets([list(level) for level in levels.values()], *columns)
    return grouped.agg(coalesce(*label_exprs).alias(label), *aggregates)


def compute_segment_errors(
    scored_df: DataFrame, panel: Panel, forecast_col: str, metric_names: Sequence[str]
) -> DataFrame:
    """Compute metrics per ``dimension`` (family, store, weekday) and ``segment`` (as a string)."""
    levels = {"family": [panel.family], "store": [panel.store], "dow": ["dow"]}
    with_weekday_df = scored_df.withColumn("dow", weekday(panel.date))
    errors_df = aggregate_grouping_sets(
        with_weekday_df,
        levels,
        "dimension",
        *build_metric_columns(panel.target, forecast_col, *metric_names),
    )
    segment = coalesce(*[col(column).cast("string") for [column] in levels.values()])
    return errors_df.select("dimension", segment.alias("segment"), *metric_names)


def find_largest_errors(
    scored_df: DataFrame, panel: Panel, forecast_col: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` families, stores and series by MAE and, separately, by bias."""
    levels = {"family": [panel.family], "store": [panel.store], "series": panel.keys}
    aggregates = build_metric_columns(
        panel.target, forecast_col, "n_rows", "mae", "bias"
    )
    scores_df = aggregate_grouping_sets(
        scored_df, levels, "dimension", *aggregates
    ).select(
        "*",
        explode_variants(
            {"measure": name, "score": col(name)} for name in ("mae", "bias")
        ),
    )
    order_by = [round_for_ranking("score").desc(), *panel.keys]
    top_errors_df = get_top_k(scores_df, ["dimension", "measure"], order_by, k, "place")
    return top_errors_df.select(
        "dimension", "measure", "place", *panel.keys, "n_rows", "score"
    )


def compute_hierarchy_errors(
    scored_df: DataFrame, panel: Panel, forecast_col: str
) -> DataFrame:
    """Compute error metrics on daily sums at the series, store, family and total levels."""
    levels = {
        "series": panel.row_key,
        "store": [panel.date, panel.store],
        "family": [panel.date, panel.family],
        "total": [panel.date],
    }
    sums = [F.sum(name).alias(name) for name in (panel.target, forecast_col)]
    return (
        aggregate_grouping_sets(scored_df, levels, "level", *sums)
        .groupBy("level")
        .agg(
            *build_metric_columns(
                panel.target, forecast_col, "n_rows", "rmse", "mae", "smape_eps"
            )
        )
        .withColumnRenamed("n_rows", "n_cells")
    )


def add_prediction_intervals(
    scored_df: DataFrame,
    panel: Panel,
    forecast_col: str,
    cutoff: dt.date,
    tail_probability: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return the rows after the cutoff with prediction intervals added.

    Intervals are calibrated on each family's ``n_calibration`` residuals up to the cutoff, with the
    fraction ``tail_probability`` of them beyond each bound. Bounds are floored at 0, and are null
    for a family without calibration rows.
    """
    calibration_df, evaluation_df = split_at_cutoff(scored_df, panel.date, cutoff)
    residuals_df = calibration_df.withColumn(
        "_residual", col(panel.target) - col(forecast_col)
    )
    quantiles = {"lower_bound": tail_probability, "upper_bound": 1 - tail_probability}
    offsets_df = compute_exact_quantiles(
        residuals_df, panel.family, "_residual", panel.row_id, quantiles
    )
    bounds = {name: floor_at_zero(col(forecast_col) + col(name)) for name in quantiles}
    joined_df = join_lookup(
        evaluation_df,
        offsets_df.withColumnRenamed("n", "n_calibration"),
        [panel.family],
    )
    return joined_df.withColumns(bounds).fillna(0, "n_calibration")


def compute_interval_coverage(intervals_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute interval coverage per family from the output of ``add_prediction_intervals``."""
    actual = col(panel.target)
    lower = col("lower_bound")
    upper = col("upper_bound")
    return (
        intervals_df.filter(lower.isNotNull())
        .groupBy(panel.family)
        .agg(
            count("*").alias("n_rows"),
            count_if(actual < lower - _TOLERANCE).alias("n_below"),
            count_if(actual > upper + _TOLERANCE).alias("n_above"),
            avg(upper - lower).alias("mean_width"),
        )
        .withColumn("coverage", 1 - (col("n_below") + col("n_above")) / col("n_rows"))
    )


def compute_scaled_errors(
    scored_df: DataFrame, history_df: DataFrame, panel: Panel, forecast_col: str
) -> DataFrame:
    """Compute per-series errors, scaled by the weekly seasonal naive errors on ``history_df``.

    These are MASE and RMSSE (Hyndman and Koehler, 2006). Values below 1 beat the naive forecast,
    and unlike raw errors they are comparable across series of any magnitude. They are null if the
    naive error is missing or zero.
    """
    naive_df = add_trailing_features(
        history_df, panel, [Trailing("_naive", panel.target, "lag", WEEK)]
    )
    scale = struct(*build_metric_columns(panel.target, "_naive", "mae", "rmse"))
    scales_df = naive_df.groupBy(*panel.keys).agg(scale.alias("_scale"))
    errors_df = scored_df.groupBy(*panel.keys).agg(
        *build_metric_columns(panel.target, forecast_col, "n_rows", "mae", "rmse")
    )
    return errors_df.join(scales_df, list(panel.keys), "left").select(
        *errors_df.columns,
        try_divide("mae", "_scale.mae").alias("mase"),
        try_divide("rmse", "_scale.rmse").alias("rmsse"),
    )


def validate_predictions(
    predictions_df: DataFrame,
    actuals_df: DataFrame,
    panel: Panel,
    members: Sequence[str],
) -> DataFrame:
    """Count missing, negative and unmatched predictions for each ensemble member.

    Every actual row in the predictions' date range is expected to have a prediction. The ``passed``
    column indicates whether the member may be published.
    """
    date = col(panel.date)
    dates_df = _filter_to_id_range(actuals_df, predictions_df, panel.row_id).select(
        panel.row_id, panel.date
    )
    joined_df = predictions_df.dropDuplicates([panel.row_id]).join(
        dates_df, panel.row_id, "left"
    )
    count_exprs = []
    for member in members:
        prediction = col(prediction_column(member))
        counts = struct(
            count_if(date.isNotNull() & prediction.isNotNull()).alias("given"),
            count_if(date.isNotNull() & (prediction < 0)).alias("negative"),
            count_if(date.isNull() & prediction.isNotNull()).alias("stray"),
        )
        count_exprs.append(counts)
    first_date, last_date, *member_counts = joined_df.agg(
        F.min(date), F.max(date), *count_exprs
    ).first()

    num_expected = col("n_expected")
    results = [
        {
            "member": member,
            "n_expected": num_expected,
            "n_missing": num_expected - counts.given,
            "n_negative": lit(counts.negative).cast("bigint"),
            "n_stray": lit(counts.stray).cast("bigint"),
        }
        for member, counts in zip(members, member_counts, strict=True)
    ]
    passed = (num_expected > 0) & (col("n_missing") == 0) & (col("n_negative") == 0)
    expected_count_df = actuals_df.filter(date.between(first_date, last_date)).agg(
        count("*").alias("n_expected")
    )
    return expected_count_df.select(explode_variants(results)).withColumn(
        "passed", passed
    )


def _filter_to_id_range(
    actuals_df: DataFrame, predictions_df: DataFrame, id_col: str
) -> DataFrame:
    min_id, max_id = predictions_df.agg(F.min(id_col), F.max(id_col)).first()
    return actuals_df.filter(col(id_col).between(min_id, max_id))
