"""Baseline forecasts for benchmarking trained models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    datediff,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    weekday,
    when,
)

from panelcast.functions.metrics import round_for_ranking, mae
from panelcast.operators.windows import WEEK
from panelcast.panel import Panel

SMOOTHING_ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def compute_horizon_errors(df: DataFrame, panel: Panel, cutoff: dt.date) -> DataFrame:
    """Compute the MAE of two weekly seasonal naive forecasts for each day after the cutoff.

    The fixed-origin forecast repeats the last week up to the cutoff, as in production. The
    rolling-origin forecast uses the value one week before each row, as in holdout evaluation.
    """
    date = col(panel.date)
    actual = col(panel.target)
    weekday_window = Window.partitionBy(*panel.keys, weekday(date)).orderBy(
        unix_date(date)
    )
    forecasts = {
        "_fixed": F.max(when(date <= cutoff, actual)).over(weekday_window),
        "_rolling": F.max(actual).over(weekday_window.rangeBetween(-WEEK, -WEEK)),
    }
    return (
        df.filter(date > cutoff - dt.timedelta(days=WEEK))
        .withColumns(forecasts)
        .filter(date > cutoff)
        .dropna(subset=[panel.target, *forecasts])
        .groupBy(datediff(date, lit(cutoff)).alias("horizon"))
        .agg(
            F.count("*").alias("n_rows"),
            mae(actual, col("_fixed")).alias("mae_fixed"),
            mae(actual, col("_rolling")).alias("mae_rolling"),
        )
    )


def fit_exponential_smoothing(
    df: DataFrame, panel: Panel, alphas: Sequence[float] = SMOOTHING_ALPHAS
) -> DataFrame:
    """Fit simple exponential smoothing to each series with at least two non-null values.

    Returns the smoothing factor ``alpha`` with the lowest one-step ``rmse``, and the final ``level``.
    """
    values, count = col("_values"), col("n_known")

    def fit(alpha: Column) -> Column:
        def update_state(state: Column, value: Column) -> Column:
            error = value - state.level
            return _build_smoothing_state(
                alpha * value + (1 - alpha) * state.level, state.squares + error * error
            )

        def finalize(state: Column) -> Column:
            rmse = sqrt(state.squares / (count - 1))
            return struct(
                round_for_ranking(rmse).alias("_score"),
                alpha.alias("alpha"),
                rmse.alias("rmse"),
                state.level.alias("level"),
            )

        remaining_values = F.slice(values, 2, size(values))
        return aggregate(
            remaining_values,
            _build_smoothing_state(values[0], lit(0.0)),
            update_state,
            finalize,
        )

    observation = struct(panel.date, col(panel.target).cast("double").alias("value"))
    ordered_values = sort_array(collect_list(observation)).value
    return (
        df.filter(col(panel.target).isNotNull())
        # Map-side aggregation doesn't shrink collect_list data, so shuffle the raw rows instead.
        .repartition(*panel.keys)
        .groupBy(*panel.keys)
        .agg(F.count("*").alias("n_known"), ordered_values.alias("_values"))
        .filter(count >= 2)
        .withColumn("_best", array_min(transform(lit(list(alphas)), fit)))
        .select(*panel.keys, "n_known", "_best.alpha", "_best.rmse", "_best.level")
    )


def _build_smoothing_state(level: Column, sum_squared_errors: Column) -> Column:
    return struct(level.alias("level"), sum_squared_errors.alias("squares"))
