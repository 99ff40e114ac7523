"""Size-aware joins of lookup tables, such as aggregates joined back to their source rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_entries,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from panelcast.sources.scratch import checkpoint

BROADCAST_LIMIT = "spark.panelcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, and whether it is small enough to broadcast."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint the DataFrame and compare its estimated size with the broadcast limit."""
        df, limit_bytes = checkpoint(df), broadcast_limit(df.sparkSession)
        size_bytes = (
            df.agg(F.sum(_estimate_size_bytes(struct(*df.columns), df.schema))).first()[
                0
            ]
            or 0
        )
        if size_bytes > limit_bytes:
            _log.info(
                "shuffling to join %s: %d bytes exceed the limit",
                df.columns,
                size_bytes,
            )
        return cls(df, size_bytes <= limit_bytes)

    def named(self, *columns: str) -> Lookup:
        """Return a copy of the lookup with its columns renamed."""
        return Lookup(self.table.toDF(*columns), self.small)

    def marked(self) -> DataFrame:
        """Return the table with a join hint based on its size; see ``broadcast_if_small``."""
        if self.small:
            return broadcast(self.table)
        conf = self.table.sparkSession.conf
        if conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
            conf.set(_FORCE_SKEW_JOIN_KEY, "true")
        return self.table.hint("merge")

    def attach(
        self, df: DataFrame, join_keys: Sequence[str], salt_by: Sequence[str]
    ) -> DataFrame:
        """Left-join the lookup to ``df``, handling skewed join keys.

        A large lookup is joined on the keys plus a salt hashed from the ``salt_by`` columns, which
        should distinguish rows that share a key. Lookup rows are replicated only to the salts that
        occur for their key, so rare keys aren't multiplied. This requires a second pass over the
        key columns of ``df``.
        """
        if self.small:
            return df.join(broadcast(self.table), list(join_keys), "left")
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt_col = get_unused_column_name(df, "salt")
        salted_df = df.withColumn(salt_col, pmod(xxhash64(*salt_by), lit(num_salts)))
        replicated_df = (
            salted_df.select(*join_keys, salt_col)
            .distinct()
            .join(self.table.hint("merge"), list(join_keys))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, salt_col], "left"
        ).drop(salt_col)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)))


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint only if it is within the broadcast limit.

    Broadcasting avoids shuffling the large side. Above the limit, the table gets a sort-merge join
    hint instead. Because it is checkpointed, it enters that join as a plain shuffle, the plan shape
    that adaptive query execution needs to split a hot key across tasks. Unless the session already
    configures it, skew join optimization is then forced on, even if it adds a shuffle.
    """
    return Lookup.of(lookup_df).marked()


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of unknown size that has one row per key."""
    return df.join(broadcast_if_small(lookup_df), list(join_keys), "left")


def join_by_date(df: DataFrame, daily_df: DataFrame, date_col: str) -> DataFrame:
    """Left-join a table with one row per date: at most 366 rows a year, so it is broadcast."""
    return df.join(broadcast(daily_df), date_col, "left")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one 8-byte word plus any variable-length content."""
    word_size = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_size_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            word_size,
            lambda acc, item: acc + _estimate_size_bytes(item, data_type.elementType),
        )
        return coalesce(array_bytes, word_size)
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(word_size + octet_length(value), word_size)
    return word_size
