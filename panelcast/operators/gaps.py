"""Null interpolation and missing-date filling for time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from panelcast.panel import Panel

POSITION_COL = "_position"


def interpolate(df: DataFrame, series_window: WindowSpec, column: str) -> DataFrame:
    """Fill a column's nulls within each series and record the fill type in a new ``fill`` column.

    Nulls between non-null values are interpolated linearly by row position ('inner'). Nulls after
    the last non-null value are forward-filled ('trailing'), and those before the first are
    backfilled ('leading'). Other rows are labelled 'known', or 'none' if the whole series is null.
    """
    indexed_df = df.withColumn(POSITION_COL, row_number().over(series_window))
    return interpolate_within_blocks(indexed_df, series_window, column).select(
        *df.columns, "fill"
    )


def interpolate_within_blocks(
    indexed_df: DataFrame,
    block_window: WindowSpec,
    column: str,
    prev_boundary: Column | None = None,
    next_boundary: Column | None = None,
) -> DataFrame:
    """Like ``interpolate``, but within blocks of a series. Requires a ``POSITION_COL`` column.

    ``prev_boundary`` and ``next_boundary`` are the nearest non-null points outside the block, as
    structs of ``x`` and ``y``.
    """
    value = col(column)
    position = col(POSITION_COL)
    point = when(value.isNotNull(), struct(position.alias("x"), value.alias("y")))
    # lag/lead with IGNORE NULLS find both neighbours in linear time and without a second sort.
    neighbours_df = indexed_df.withColumn("_point", point).withColumns(
        {
            "_before": coalesce(
                expr("lag(_point) IGNORE NULLS").over(block_window), lit(prev_boundary)
            ),
            "_after": coalesce(
                expr("lead(_point) IGNORE NULLS").over(block_window), lit(next_boundary)
            ),
        }
    )
    before, after = col("_before"), col("_after")
    interpolated = before.y + (after.y - before.y) * (position - before.x) / (
        after.x - before.x
    )
    fill_type = (
        when(value.isNotNull(), "known")
        .when(before.isNotNull() & after.isNotNull(), "inner")
        .when(before.isNotNull(), "trailing")
        .when(after.isNotNull(), "leading")
        .otherwise("none")
    )
    filled_cols = {
        column: coalesce(value, interpolated, before.y, after.y),
        "fill": fill_type,
    }
    return neighbours_df.withColumns(filled_cols).select(*indexed_df.columns, "fill")


def densify(df: DataFrame, panel: Panel) -> DataFrame:
    """Add a row for every missing day between the first and last date of each series.

    Added rows have ``is_added`` set to true, promotion set to 0 and nulls in other non-key columns.
    Each row is exploded over the gap that follows it, which avoids a calendar join.
    """
    date = col(panel.date)
    is_added = col("_ahead") > 0
    gap_days = datediff(lead(date).over(panel.series()), date) - 1
    exploded_df = df.withColumn("_gap", greatest(gap_days, lit(0))).withColumn(
        "_ahead", explode(sequence(lit(0), "_gap"))
    )
    value_cols = {
        name: when(is_added, 0 if name == panel.promotion else None).otherwise(
            col(name)
        )
        for name in df.columns
        if name not in panel.row_key
    }
    updated_cols = {
        **value_cols,
        panel.date: date_add(date, col("_ahead")),
        "is_added": is_added,
    }
    return exploded_df.withColumns(updated_cols).drop("_gap", "_ahead")
