"""Rolling statistics of a group of series, such as a whole store or a family across stores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    try_element_at,
    unix_date,
    xxhash64,
)

from panelcast.operators.lookups import (
    join_lookup,
    broadcast_if_small,
    get_unused_column_name,
)
from panelcast.operators.windows import Trailing, add_trailing_features, get_stat_label
from panelcast.panel import Panel
from panelcast.settings import GroupSpec

# Approximate rows per shard. Larger groups are split into multiple shards by series.
SHARD_ROWS = 100_000

# Approximate number of narrow rows a task can sort without spilling.
_ROWS_PER_TASK = 1_000_000

# Spark map lookups are linear scans, so dates are nested in pages of 2 ** 4 days each.
_PAGE_BITS = 4


def build_group_features(panel: Panel, spec: GroupSpec) -> list[Trailing]:
    """Build one feature per window and statistic, e.g. ``store_nbr_7_mean``, ``family_28_std``."""
    prefix = "_".join(spec.group_by)
    return [
        Trailing(
            f"{prefix}_{window}_{get_stat_label(stat)}", panel.target, stat, window
        )
        for window in spec.windows
        for stat in spec.stats
    ]


def compute_daily_group_features(
    rows: DataFrame,
    panel: Panel,
    group_cols: Sequence[str],
    features: Sequence[Trailing],
    after: dt.date | None = None,
) -> DataFrame:
    """Compute features of each group's daily mean target, returning one row per group and date.

    The mean uses map-side aggregation, so even a heavily skewed group is reduced to one row per
    date before windowing, and no same-day value leaks into a window. If ``after`` is set, only
    later dates are returned, and only the history they need is aggregated.
    """
    daily_df = rows.groupBy(*group_cols, panel.date).agg(
        avg(panel.target).alias(panel.target)
    )
    group_panel = replace(panel, keys=tuple(group_cols))
    return add_trailing_features(daily_df, group_panel, features, after).drop(
        panel.target
    )


def add_group_features(
    rows: DataFrame,
    panel: Panel,
    group_cols: Sequence[str],
    features: Sequence[Trailing],
) -> DataFrame:
    """Compute daily group features and join them to each row on group and date."""
    return join_lookup(
        rows,
        compute_daily_group_features(rows, panel, group_cols, features),
        [*group_cols, panel.date],
    )


def add_trailing_and_join_daily(
    rows: DataFrame,
    panel: Panel,
    features: Sequence[Trailing],
    group_cols: Sequence[str],
    days: DataFrame,
) -> DataFrame:
    """Add per-series features and left-join ``days`` on group and date, shuffling ``rows`` once.

    ``group_cols`` must be a subset of the series keys. Rows are partitioned by group, and large
    groups are sharded by series. Each shard is joined to a single map of its group's daily values,
    whose size is bounded by the number of dates. Series that share daily values end up adjacent,
    which also improves compression.
    """
    shard_col, num_shards_col, date_map_col = (
        get_unused_column_name(rows, base_name)
        for base_name in ("shard", "shards", "by_date")
    )
    shard_counts_df = rows.groupBy(*group_cols).agg(
        ceil(count("*") / SHARD_ROWS).alias(num_shards_col)
    )
    large_groups_df = broadcast_if_small(
        shard_counts_df.filter(col(num_shards_col) > 1)
    )
    num_shards = coalesce(num_shards_col, lit(1))
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_cols = [*group_cols, shard_col]
    num_partitions = rows.count() // _ROWS_PER_TASK
    repartition_args = (
        [num_partitions, *partition_cols]
        if num_partitions > min_partitions
        else partition_cols
    )

    def repartition_by_shard(df: DataFrame, shard_id: Column) -> DataFrame:
        sharded_df = df.join(large_groups_df, [*group_cols], "left").withColumn(
            shard_col, shard_id
        )
        return sharded_df.drop(num_shards_col).repartition(*repartition_args)

    daily_values = struct(*days.drop(*group_cols, panel.date).columns)
    page_id = shiftright(unix_date(col(panel.date).cast("date")), _PAGE_BITS)
    page_col = get_unused_column_name(days, "page")
    pages = (
        days.dropna(subset=panel.date)
        .repartition(*group_cols)
        .groupBy(*group_cols, page_id.alias(page_col))
    )
    pages = pages.agg(_collect_map(panel.date, daily_values).alias(date_map_col))
    date_maps_df = pages.groupBy(*group_cols).agg(
        _collect_map(page_col, col(date_map_col)).alias(date_map_col)
    )
    replicated_df = repartition_by_shard(
        date_maps_df, explode(sequence(lit(0).cast("bigint"), num_shards - 1))
    )
    sharded_panel = replace(
        panel, keys=tuple(dict.fromkeys([*partition_cols, *panel.keys]))
    )
    series_df = repartition_by_shard(rows, pmod(xxhash64(*panel.keys), num_shards))
    joined_df = add_trailing_features(series_df, sharded_panel, features).join(
        replicated_df.hint("merge"), partition_cols, "left"
    )
    # A generator evaluates the map lookup once, however many filters and columns use the result.
    daily_cols = inline(
        array(try_element_at(try_element_at(date_map_col, page_id), col(panel.date)))
    )
    return joined_df.select(
        *joined_df.drop(shard_col, date_map_col).columns, daily_cols
    )


def _collect_map(key: str, value: Column) -> Column:
    return map_from_entries(collect_list(struct(key, value)))
