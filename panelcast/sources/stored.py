"""Append-only Parquet tables with atomic batch commits.

Each batch is written to a new folder and then committed with a marker file. Readers skip
uncommitted folders, so an interrupted write leaves the table unchanged. Nothing is ever overwritten
or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelcast.operators.lookups import broadcast_if_small
from panelcast.operators.ordering import get_latest_rows
from panelcast.sources import files
from panelcast.sources.tables import create_parquet_writer

BATCH_COLUMN = "batch_nbr"


class AppendOnlyTable:
    """An append-only table, written in batches. Supports concurrent writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def batches(self) -> dict[str, str]:
        """Return the folder of each committed batch, keyed by batch name."""
        markers = files.list_names(self.spark, f"{self.path}/_batches")
        folders = [marker.removesuffix(".json") for marker in markers]
        return {
            folder.rpartition("-")[0]: f"{self.path}/{folder}" for folder in folders
        }

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Append a batch. Passing a ``name`` makes the append idempotent."""
        if name not in self.batches():
            folder = f"{name or uuid4().hex}-{uuid4().hex[:12]}"
            create_parquet_writer(df).parquet(f"{self.path}/{folder}")
            files.publish_json(
                self.spark, f"{self.path}/_batches/{folder}.json", df.columns
            )

    def read(
        self,
        schema: StructType | str | None = None,
        names: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all batches, or only the named ones. Without ``schema``, their schemas are merged."""
        folders = [
            path
            for name, path in self.batches().items()
            if names is None or name in names
        ]
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*folders)
        if not folders:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.option("mergeSchema", True).parquet(*folders)

    def append_new(self, df: DataFrame) -> None:
        """Append the distinct rows that aren't already in the table. This is idempotent."""
        self.append(
            df.subtract(self.read(df.schema)) if self.batches() else df.distinct()
        )


class ChangeLog:
    """Numbered batches of upserts. A key's current row comes from the latest batch containing it.

    Keys must be non-null and unique within each batch. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._table = AppendOnlyTable(spark, path)
        self._keys = list(keys)

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(map(int, self._table.batches()))

    def append(self, df: DataFrame, batch_number: int | None = None) -> int:
        """Append a batch and return its number (by default the next). Idempotent per number."""
        batch_number = (
            max(self.numbers(), default=-1) + 1
            if batch_number is None
            else batch_number
        )
        self._table.append(
            df.withColumn(BATCH_COLUMN, lit(batch_number).cast("bigint")),
            str(batch_number),
        )
        return batch_number

    def current(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row and its ``BATCH_COLUMN`` for each key selected by ``key_filter``.

        The first batch is often a full historical load, so it is filtered rather than shuffled.
        """
        names = [*map(str, self.numbers())]
        base_df = self._table.read(names=names[:1])
        if len(names) == 1:
            return key_filter(base_df)
        updates_df = self._table.read(base_df.schema, names[1:])
        latest_df = get_latest_rows(key_filter(updates_df), self._keys, [BATCH_COLUMN])
        updated_keys_df = broadcast_if_small(latest_df.select(*self._keys))
        return latest_df.unionByName(
            key_filter(base_df).join(updated_keys_df, self._keys, "left_anti")
        )
