"""Column types, writers and helpers for Parquet and CSV tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.panel import Panel
from panelcast.sources.files import require_replaceable

OIL_PRICE_COLUMN = "dcoilwtico"
TRANSACTIONS_COLUMN = "transactions"
DELIVERY_ID_COLUMN = "delivery_id"
RECEIVED_AT_COLUMN = "received_at"

# RFC 4180 with a header line. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# For full-history Parquet tables. Doubles compress far better than with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def get_column_types(panel: Panel) -> dict[str, str]:
    """Return the Spark type of each non-string input column."""
    return {
        OIL_PRICE_COLUMN: "double",
        TRANSACTIONS_COLUMN: "bigint",
        DELIVERY_ID_COLUMN: "bigint",
        RECEIVED_AT_COLUMN: "timestamp_ntz",
        panel.row_id: "bigint",
        panel.date: "date",
        panel.store: "bigint",
        panel.target: "double",
        panel.promotion: "int",
    }


def is_csv(path: str) -> bool:
    """Return whether the file or folder has a plain or compressed CSV extension."""
    return path.rstrip("/").endswith((".csv", ".csv.gz", ".csv.bz2"))


def create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer with dictionary encoding disabled for double columns.

    Means and deviations have high cardinality, and trying to dictionary-encode them would more
    than double the write time.
    """
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in double_columns}
    )


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write the rows as Parquet, overwriting any previous output, and read them back."""
    require_replaceable(rows.sparkSession, path)
    create_parquet_writer(rows).options(**options or {}).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bucketed(
    rows: DataFrame, panel: Panel, table_name: str, path: str, num_buckets: int
) -> None:
    """Create a catalog table bucketed by series key, with one sorted file per bucket.

    Windows, joins and aggregations on the series keys then need no shuffle. The table must not
    already exist.
    """
    writer = create_parquet_writer(rows.repartition(num_buckets, *panel.keys)).bucketBy(
        num_buckets, *panel.keys
    )
    writer.sortBy(*panel.keys, panel.date).saveAsTable(table_name, path=path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write the rows as CSV with a header, one file per partition, overwriting previous output."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write the rows as JSON Lines, overwriting any previous output."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").json(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_partition_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as per-fold scores."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
