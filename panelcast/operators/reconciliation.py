"""Reconciliation of series forecasts to store and family totals by iterative proportional fitting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from panelcast.operators.lookups import Lookup
from panelcast.panel import Panel
from panelcast.sources.scratch import checkpoint

# Groups whose values sum to less than this can't be scaled and are left unchanged.
_EPSILON = 1e-9


def reconcile(
    df: DataFrame,
    store_targets_df: DataFrame,
    family_targets_df: DataFrame,
    panel: Panel,
    num_iterations: int,
) -> DataFrame:
    """Add the ``reconciled`` value of each forecast ``p``, plus its groups' targets and totals.

    Each iteration scales every family-day to its ``target`` in ``family_targets_df``, then every
    store-day to its ``target`` in ``store_targets_df``. A missing target defaults to the group's
    sum of ``p``.

    The input rows are never updated. A reconciled value is ``p`` times a store-day scale factor and
    a family-day scale factor, and each step recomputes one level's factors from sums scaled by the
    other's, so every iteration costs the same. The number of store-days grows with the data, so
    their factors are never broadcast. Instead, the rows stay partitioned by store-day, which has
    one row per series, and the factors are co-partitioned with them.
    """
    df, forecast = checkpoint(df), col("p")
    level_keys = {
        "store": [panel.date, panel.store],
        "family": [panel.date, panel.family],
    }

    def init_scales(level: str, targets_df: DataFrame) -> Lookup:
        sums_df = df.groupBy(*level_keys[level]).agg(F.sum(forecast).alias("p"))
        sums_df = sums_df.join(targets_df, level_keys[level], "left")
        target = coalesce("target", forecast).alias(f"{level}_target")
        return Lookup.of(
            sums_df.select(*level_keys[level], target, lit(1.0).alias(f"{level}_scale"))
        )

    def join_on_level(
        source_df: DataFrame, level: str, lookup_df: DataFrame
    ) -> DataFrame:
        if level == "store":
            copartitioned_df = lookup_df.repartition(num_partitions, *level_keys[level])
            return source_df.join(
                copartitioned_df.hint("merge"), level_keys[level], "left"
            )
        return Lookup(lookup_df, scales[level].small).attach(
            source_df, level_keys[level], panel.keys
        )

    def join_scales(source_df: DataFrame, level: str) -> DataFrame:
        return join_on_level(source_df, level, scales[level].table)

    def recompute_scales(level: str, other_level: str) -> Lookup:
        target = F.max(f"{level}_target")
        scale = F.max(f"{level}_scale")
        total = F.sum("part")
        contributions_df = join_scales(df, other_level).withColumn(
            "part", forecast * col(f"{other_level}_scale")
        )
        combined_df = scales[level].table.unionByName(
            contributions_df.select(*level_keys[level], "part"), True
        )
        new_scale = when(
            scale * total >= _EPSILON, try_divide(target, total)
        ).otherwise(scale)
        new_scales_df = combined_df.groupBy(*level_keys[level]).agg(target, new_scale)
        return Lookup(
            checkpoint(new_scales_df.toDF(*scales[level].table.columns)),
            scales[level].small,
        )

    scales = {
        "store": init_scales("store", store_targets_df),
        "family": init_scales("family", family_targets_df),
    }
    num_partitions = max(df.rdd.getNumPartitions(), 2)
    df = df.repartition(num_partitions, *level_keys["store"]).sortWithinPartitions(
        *level_keys["store"]
    )
    df.persist(StorageLevel.DISK_ONLY)
    try:
        df.count()
        for level, other_level in [
            ("family", "store"),
            ("store", "family"),
        ] * num_iterations:
            scales[level] = recompute_scales(level, other_level)
    finally:
        df.unpersist()
    reconciled = (forecast * col("store_scale") * col("family_scale")).alias(
        "reconciled"
    )
    result_df = scaled_df = join_scales(join_scales(df, "store"), "family").select(
        "*", reconciled
    )
    for level, group_cols in level_keys.items():
        totals_df = scaled_df.groupBy(*group_cols).agg(
            F.sum("reconciled").alias(f"{level}_total")
        )
        result_df = join_on_level(result_df, level, totals_df)
    summary_cols = [
        f"{level}_{suffix}" for level in level_keys for suffix in ("target", "total")
    ]
    return result_df.select(*df.columns, "reconciled", *summary_cols)
