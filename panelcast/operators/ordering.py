"""Row indexes, ranks and order statistics that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelcast.functions.values import explode_variants
from panelcast.operators.lookups import broadcast_if_small
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import create_single_partition_df

# Spark numbers output files with five digits, so file name order matches sort order up to this limit.
MAX_SORTED_PARTITIONS = 100_000

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_NUM_SALT_BUCKETS = 256


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Sort the rows and add a contiguous zero-based index. ``order_by`` must be unique.

    Each range partition numbers its own rows and adds the sizes of the preceding partitions. The
    sorted rows are checkpointed so that counting and indexing use the same range boundaries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_cap = (
        [MAX_SORTED_PARTITIONS] if num_partitions > MAX_SORTED_PARTITIONS else []
    )
    sorted_df = checkpoint(
        df.repartitionByRange(*partition_cap, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_offset", monotonically_increasing_id() % (1 << _ROW_BITS))
    )
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    start_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0)
    )
    offsets_df = create_single_partition_df(
        df.sparkSession,
        [
            {"_range": partition_id, "_start": start}
            for partition_id, start in start_offsets
        ],
        "_range int, _start bigint",
    )
    row_index = col("_start") + col("_offset")
    joined_df = sorted_df.join(broadcast(offsets_df), "_range")
    return joined_df.select(row_index.alias(index_col), *df.columns)


def compute_exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    id_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's non-null count ``n`` and one column per named quantile.

    Quantile q is the ceil(q * n)-th smallest value. All groups are range-sorted together, so a
    large group spans many partitions, and the quantile values are then selected by row index.
    """
    non_null_df = df.filter(col(value_col).isNotNull()).select(
        group_col, value_col, id_col
    )
    indexed_df = add_row_index(non_null_df, [group_col, value_col, id_col], "_position")
    group_ranges_df = indexed_df.groupBy(group_col).agg(
        F.min("_position").alias("_first"), count("*").alias("n")
    )
    ranks = {
        name: expr(f"(n * {quantile.numerator} - 1) div {quantile.denominator}")
        for name, quantile in quantiles.items()
    }
    positions_df = group_ranges_df.select(
        "n",
        explode_variants(
            {"_name": name, "_position": col("_first") + ranks[name]} for name in ranks
        ),
    )
    quantile_cols = [
        F.max(when(col("_name") == name, col(value_col))).alias(name)
        for name in quantiles
    ]
    return (
        indexed_df.join(broadcast_if_small(positions_df), "_position")
        .groupBy(group_col, "n")
        .agg(*quantile_cols)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Streaming queries keep these rows as state."""
    latest = max_by(struct(*df.drop(*keys).columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def get_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For a small ``k``, Spark keeps only ``k`` rows per group in each task before the shuffle. For a
    larger ``k``, each group is first reduced to the top ``k`` rows per salt bucket.
    """

    def filter_top_k(candidates_df: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, rank).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(df, pmod(xxhash64(*df.columns), lit(_NUM_SALT_BUCKETS))).drop(
            rank_col
        )
    return filter_top_k(df)
