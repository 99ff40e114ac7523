"""Recursive multi-step forecasting, where each forecast is an input to the next step.

Each series is packed into one row, a timeline: ``values`` holds its recent and future values in
date order, and ``ahead`` holds its future rows, each with a ``slot`` index into ``values``. Each
step fills one slot of every series, so rows are shuffled only at the start, whatever the horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from panelcast.functions.arrays import array_mean
from panelcast.functions.values import floor_at_zero
from panelcast.operators.splits import IS_FUTURE
from panelcast.operators.windows import WEEK, filter_with_lookback
from panelcast.panel import Panel
from panelcast.sources.scratch import checkpoint

LAST_WEEK = "last_week"

_STEPS_PER_CHECKPOINT = 7

Predict = Callable[[DataFrame, str], DataFrame]


def build_timelines(
    df: DataFrame, panel: Panel, origin: dt.date, carry: Sequence[str]
) -> DataFrame:
    """Build one timeline per series that has future rows, including ``carry`` columns in ``ahead``.

    ``values`` is left-padded with a week of nulls so that every slot has a full week of lookback.
    """
    day_struct = struct(
        panel.date, IS_FUTURE, col(panel.target).cast("double").alias("value"), *carry
    )
    indexed_days = transform(
        "_days", lambda row, index: row.withField("slot", index + WEEK)
    )
    padding = array_repeat(lit(None).cast("double"), WEEK)
    return (
        filter_with_lookback(df, panel, origin, WEEK)
        .repartition(*panel.keys)
        .groupBy(*panel.keys)
        .agg(
            sort_array(collect_list(day_struct)).alias("_days"),
            F.max(IS_FUTURE).alias("_wanted"),
        )
        .filter("_wanted")
        .select(
            *panel.keys,
            concat(padding, col("_days.value")).alias("values"),
            F.filter(indexed_days, lambda row: row[IS_FUTURE]).alias("ahead"),
        )
    )


def forecast_weekly_mean(timelines_df: DataFrame) -> DataFrame:
    """Fill each slot with the mean of the previous week's non-null values, or 0 if there are none."""

    def forecast_step(values: Column, row: Column) -> Column:
        mean = array_mean(F.filter(_slice_previous_week(values, row.slot), isnotnull))
        return _set_slot_value(
            values, row.slot, coalesce(floor_at_zero(mean), lit(0.0))
        )

    return timelines_df.withColumn(
        "values", aggregate("ahead", "values", forecast_step)
    )


def forecast_with_model(timelines_df: DataFrame, predict: Predict) -> DataFrame:
    """Fill the slots one step at a time with a model's prediction, floored at 0.

    ``predict(df, name)`` adds the column ``name`` to a DataFrame that has the timeline's columns,
    the fields of the future row, and the previous seven values as the array ``last_week``.
    """
    timelines_df = checkpoint(timelines_df)
    num_steps = timelines_df.agg(F.max(size("ahead"))).first()[0] or 0
    values, slot = col("values"), col("slot")
    last_week = _slice_previous_week(values, slot)
    updated_values = _set_slot_value(values, slot, floor_at_zero(col("_forecast")))
    output_cols = [
        updated_values.alias(name) if name == "values" else col(name)
        for name in timelines_df.columns
    ]
    for step in range(1, num_steps + 1):
        # A series with a shorter horizon repeats its last step, which is idempotent.
        future_row = element_at("ahead", least(lit(step), size("ahead")))
        model_input_df = (
            timelines_df.withColumn("_row", future_row)
            .select("*", "_row.*")
            .withColumn(LAST_WEEK, last_week)
        )
        timelines_df = predict(model_input_df, "_forecast").select(*output_cols)
        if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
            timelines_df = checkpoint(timelines_df)
    return timelines_df


def explode_future_rows(timelines_df: DataFrame, panel: Panel) -> DataFrame:
    """Explode timelines into future rows with ``step``, ``last_week`` and the forecast as target."""
    values, slot = col("values"), col("_row.slot")
    return timelines_df.select(
        *panel.keys, values, posexplode("ahead").alias("_index", "_row")
    ).select(
        *panel.keys,
        "_row.*",
        (col("_index") + 1).alias("step"),
        _slice_previous_week(values, slot).alias(LAST_WEEK),
        get(values, slot).alias(panel.target),
    )


def _slice_previous_week(values: Column, slot: Column) -> Column:
    return F.slice(values, slot - WEEK + 1, WEEK)


def _set_slot_value(values: Column, slot: Column, value: Column) -> Column:
    tail = F.slice(values, slot + 2, size(values))
    return concat(F.slice(values, 1, slot), array(value), tail)
