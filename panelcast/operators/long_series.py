"""Features of series that no calendar bounds, such as events or readings finer than days.

One such series may hold most of a table, so no task may ever hold it whole. Rows are numbered by a
distributed sort, and then handled in blocks of consecutive positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    window,
)

from panelcast.operators.gaps import POSITION_COL, interpolate_within_blocks
from panelcast.operators.ordering import MAX_SORTED_PARTITIONS, add_row_index
from panelcast.operators.windows import Trailing, add_trailing_features
from panelcast.panel import Panel
from panelcast.sources.tables import create_single_partition_df

BLOCK_ROWS = 10_000

_POINT_SCHEMA = "struct<x: bigint, y: double>"


def add_trailing_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    features: Sequence[Trailing],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Like ``add_trailing_features``, but for series of any length.

    ``order_by`` must be unique within a series. Each block includes copies of enough preceding rows
    to cover the longest feature lookback. These overlap rows are dropped after windowing.
    """
    lookback = max((feature.rows for feature in features), default=0)
    block_size = max(block_rows, lookback)
    block_id = _block(col(POSITION_COL), block_size)
    overlap_block_id = _block(col(POSITION_COL) + lookback, block_size)
    indexed_df = add_row_index(df, [*keys, *order_by], POSITION_COL)
    blocks_df = indexed_df.withColumn(
        "_block", explode(sequence(block_id, overlap_block_id))
    )
    block_panel = Panel(keys=("_block", *keys), date=POSITION_COL, row_id=POSITION_COL)
    features_df = add_trailing_features(blocks_df, block_panel, features)
    return features_df.filter(col("_block") == block_id).drop("_block", POSITION_COL)


def interpolate_globally(
    df: DataFrame, order_by: Sequence[str], column: str
) -> DataFrame:
    """Like ``interpolate``, but treat the whole table as one series. ``order_by`` must be unique.

    The first and last non-null points of a bounded number of blocks are collected to the driver.
    Scanning them gives each block its nearest outside points, even across all-null blocks.
    """
    spark = df.sparkSession
    position = col(POSITION_COL)
    indexed_df = add_row_index(
        df.withColumn(column, col(column).cast("double")), order_by, POSITION_COL
    )
    num_blocks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SORTED_PARTITIONS
    )
    indexed_df = indexed_df.withColumn(
        "_block", _block(position, indexed_df.count() // num_blocks + 1)
    )

    first_point = struct(
        F.min(position).alias("x"), min_by(column, position).alias("y")
    )
    last_point = struct(F.max(position).alias("x"), max_by(column, position).alias("y"))
    first_points = [None] * num_blocks
    last_points = [None] * num_blocks
    for block_id, *endpoints in (
        indexed_df.dropna(subset=column)
        .groupBy("_block")
        .agg(first_point, last_point)
        .collect()
    ):
        first_points[block_id], last_points[block_id] = (
            point.asDict() for point in endpoints
        )
    boundaries = zip(
        range(num_blocks),
        _get_preceding_points(last_points),
        reversed(_get_preceding_points(first_points[::-1])),
    )
    boundaries_df = create_single_partition_df(
        spark,
        [dict(zip(("_block", "_earlier", "_later"), row)) for row in boundaries],
        f"_block bigint, _earlier {_POINT_SCHEMA}, _later {_POINT_SCHEMA}",
    )
    blocks_df = indexed_df.join(broadcast(boundaries_df), "_block")
    block_window = Window.partitionBy("_block").orderBy(POSITION_COL)
    filled_df = interpolate_within_blocks(
        blocks_df, block_window, column, col("_earlier"), col("_later")
    )
    return filled_df.select(*df.columns, "fill")


def resample(df: DataFrame, panel: Panel, period: str) -> DataFrame:
    """Return the period start, mean target and minimum id for each series and non-empty period.

    ``period`` is an interval such as '15 minutes'. Periods are aligned to midnight.
    """
    grouped = df.groupBy(
        window(panel.date, period).start.alias(panel.date), *panel.keys
    )
    resampled_df = grouped.agg(
        F.min(panel.row_id).alias(panel.row_id), avg(panel.target)
    )
    return resampled_df.toDF(*panel.row_key, panel.row_id, panel.target)


def _block(position: Column, block_size: int) -> Column:
    return call_function("div", position, lit(block_size))


def _get_preceding_points(points: Sequence[dict | None]) -> list[dict | None]:
    """Return the nearest non-null point before each index."""
    return [*accumulate([None, *points[:-1]], lambda acc, point: point or acc)]
