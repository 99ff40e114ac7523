"""Readers for Parquet, CSV and catalog input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline, trim

from panelcast.functions.blending import get_available_members, prediction_column
from panelcast.panel import Panel
from panelcast.sources.csv_records import has_quoted_line_breaks, read_records
from panelcast.sources.tables import CSV_OPTIONS, get_column_types, is_csv

# Path prefix that identifies a table in the session's catalog.
CATALOG_PREFIX = "table:"


def read_table(spark: SparkSession, path: str, panel: Panel) -> DataFrame:
    """Read Parquet, CSV with a header (detected by file extension), or ``table:<name>``."""
    if path.startswith(CATALOG_PREFIX):
        return spark.table(path.removeprefix(CATALOG_PREFIX))
    return (
        read_csv(spark, path, get_column_types(panel))
        if is_csv(path)
        else spark.read.parquet(path)
    )


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read an RFC 4180 file with a header, or a folder of them. Large files are read in parallel.

    ``column_types`` are applied by column name, and an unparseable value fails the job. Strings
    are preserved exactly, including quoted line breaks, and empty fields are null.
    """
    is_multiline = has_quoted_line_breaks(spark, path)
    options = CSV_OPTIONS | {"multiLine": is_multiline, "mode": "FAILFAST"}
    header = spark.read.options(**options).csv(path).columns
    types = {
        prediction_column(member): "double" for member in get_available_members(header)
    } | dict(column_types)
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in header)
    if not is_multiline:
        return spark.read.options(**options).schema(schema).csv(path)
    records_df = read_records(spark, path).filter(trim("record") != "")
    return records_df.select(inline(array(from_csv("record", schema, options))))
