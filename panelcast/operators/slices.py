"""Splitting a long history into slices by series key to limit peak shuffle storage.

Shuffle data takes several times the space of the same rows in Parquet. Writing each slice before
shuffling the next means only a fraction of that space is in use at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# Row count above which a history is sliced. Smaller histories are faster to process in one pass.
LONG_HISTORY_ROWS = "spark.panelcast.longHistoryRows"
DEFAULT_LONG_HISTORY_ROWS = 2_000_000

NUM_SLICES = 4

# Sorting this many narrow rows takes about 100 MB per task.
TASK_ROWS = 750_000


def is_long_history(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` exceeds the threshold configured by ``LONG_HISTORY_ROWS``."""
    return n_rows > int(
        spark.conf.get(LONG_HISTORY_ROWS, str(DEFAULT_LONG_HISTORY_ROWS))
    )


def build_slice_predicates(keys: Sequence[str]) -> list[Column]:
    """Build one predicate per slice. Each row matches exactly one, based on a hash of its keys."""
    return [
        pmod(xxhash64(*keys), lit(NUM_SLICES)) == slice_id
        for slice_id in range(NUM_SLICES)
    ]


def spread(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``. For long histories, the partition count scales with ``n_rows``."""
    if not is_long_history(rows.sparkSession, n_rows):
        return rows.repartition(*keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        num_cores * max(math.ceil(n_rows / TASK_ROWS / num_cores), 1), *keys
    )


def split_by_series(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> list[DataFrame]:
    """Split the rows into slices of complete series, each partitioned for window functions.

    ``n_rows`` is the approximate row count. A short history is returned unchanged as one slice.
    """
    if not is_long_history(rows.sparkSession, n_rows):
        return [rows]
    return [
        spread(rows.filter(predicate), keys, n_rows // NUM_SLICES)
        for predicate in build_slice_predicates(keys)
    ]
