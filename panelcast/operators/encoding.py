"""Encoding of feature tables as numeric model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import NumericType

from panelcast.operators.lookups import broadcast_if_small
from panelcast.operators.ordering import add_row_index
from panelcast.sources import files
from panelcast.sources.tables import create_single_partition_df

UNSEEN_CODE = -1
SHORT_VOCABULARY = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table mapping the ``size`` distinct values of a string column to integer codes."""

    column: str
    table: DataFrame
    size: int

    @property
    def code(self) -> str:
        """The name of the code column."""
        return f"{self.column}_code"

    @classmethod
    def learn(cls, rows: DataFrame, column: str) -> Vocabulary:
        """Index the distinct values from 0 in Unicode code point order.

        Small vocabularies are indexed on the driver and broadcast; larger ones use a distributed sort.
        """
        distinct_df = rows.select(column).dropna().distinct()
        code_col = f"{column}_code"
        first_rows = distinct_df.orderBy(column).take(SHORT_VOCABULARY + 1)
        if len(first_rows) <= SHORT_VOCABULARY:
            codes = [
                {column: row[0], code_col: index}
                for index, row in enumerate(first_rows)
            ]
            table = create_single_partition_df(
                rows.sparkSession, codes, _build_codes_schema(column)
            )
            return cls(column, broadcast(table), len(codes))
        indexed_df = add_row_index(distinct_df, [column], code_col).select(
            column, col(code_col).cast("int")
        )
        return cls(column, broadcast_if_small(indexed_df), indexed_df.count())

    @classmethod
    def read(cls, spark: SparkSession, path: str, column: str, size: int) -> Vocabulary:
        """Load a vocabulary from Parquet."""
        table = spark.read.schema(_build_codes_schema(column)).parquet(path)
        lookup_df = (
            broadcast(table) if size <= SHORT_VOCABULARY else broadcast_if_small(table)
        )
        return cls(column, lookup_df, size)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the code column, using -1 for null or out-of-vocabulary values."""
        encoded_df = rows.drop(self.code).join(self.table, self.column, "left")
        return encoded_df.withColumn(self.code, coalesce(self.code, lit(UNSEEN_CODE)))


def require_numeric(rows: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any of the columns has a non-numeric type."""
    if non_numeric := [
        c for c in columns if not isinstance(rows.schema[c].dataType, NumericType)
    ]:
        raise TypeError(
            f"model inputs must be numeric, but these aren't: {', '.join(non_numeric)}"
        )


def align_columns(
    rows: DataFrame, columns: Sequence[str] | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` followed by the numeric ``columns`` in order, filling missing columns with 0.

    Returns ``rows`` unchanged if ``columns`` is None.
    """
    if columns is None:
        return rows
    input_columns = [
        col(name) if name in rows.columns else lit(0).alias(name) for name in columns
    ]
    aligned_df = rows.select(
        *[name for name in keep if name not in columns], *input_columns
    )
    require_numeric(aligned_df, columns)
    return aligned_df


def save_column_list(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    """Save a model's input column order as ``{"columns": [...]}``."""
    files.write_json(spark, path, {"columns": list(columns)})


def load_column_list(spark: SparkSession, path: str) -> list[str] | None:
    """Load the input column order, or return None if none was saved."""
    return (
        files.read_json(spark, path).get("columns")
        if files.exists(spark, path)
        else None
    )


def _build_codes_schema(column: str) -> str:
    return f"`{column}` string, `{column}_code` int"
