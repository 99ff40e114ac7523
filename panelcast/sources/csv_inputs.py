"""The five CSV inputs, validated line by line so that malformed lines are quarantined, not lost."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from panelcast.functions.csv_fields import parse_field, select_fields, split_fields
from panelcast.panel import Panel
from panelcast.settings import DataSpec
from panelcast.sources import files
from panelcast.sources.csv_records import has_quoted_line_breaks, read_records
from panelcast.sources.tables import (
    OIL_PRICE_COLUMN,
    TRANSACTIONS_COLUMN,
    get_column_types,
    write_table,
)
from panelcast.threads import map_concurrently

SOURCES = ("train", "test", "oil", "holidays", "transactions")
REJECTED_TABLE = "rejected_lines.parquet"


@dataclass(frozen=True)
class CsvLayout:
    """The header line of each source. Column types are looked up by name and default to string."""

    panel: Panel
    headers: Mapping[str, str]

    def __post_init__(self) -> None:
        if missing_date := [
            name for name in self.headers if self.panel.date not in self.columns(name)
        ]:
            raise ValueError(
                f"no {self.panel.date} column in: {', '.join(missing_date)}"
            )

    @classmethod
    def standard(cls, panel: Panel) -> CsvLayout:
        """Return the default layout, for when there is no file to read the headers from."""
        key_columns = [panel.row_id, *panel.row_key]
        columns = {
            "train": [*key_columns, panel.target, panel.promotion],
            "test": [*key_columns, panel.promotion],
            "oil": [panel.date, OIL_PRICE_COLUMN],
            "holidays": [panel.date, "description"],
            "transactions": [panel.date, panel.store, TRANSACTIONS_COLUMN],
        }
        return cls(
            panel, {source: ",".join(names) for source, names in columns.items()}
        )

    @classmethod
    def of_files(
        cls, spark: SparkSession, paths: Mapping[str, str], panel: Panel
    ) -> CsvLayout:
        """Infer the layout from each source's first line. Files in a folder must share a header."""
        first_rows = {
            source: spark.read.text(path).first() for source, path in paths.items()
        }
        return cls(
            panel,
            {source: row.value if row else "" for source, row in first_rows.items()},
        )

    def columns(self, source: str) -> list[str]:
        """Return the source's column names in header order."""
        return next(csv.reader([self.headers[source]]))

    def types(self) -> dict[str, str]:
        """Return the Spark type of every column across all sources."""
        declared_types = get_column_types(self.panel)
        names = [name for source in self.headers for name in self.columns(source)]
        return {name: declared_types.get(name, "string") for name in names}

    def positions(self, source: str) -> list[int]:
        """Return the index of each ``types`` column in the source's header, or -1 if absent."""
        columns = self.columns(source)
        return [columns.index(name) if name in columns else -1 for name in self.types()]


def get_source_paths(data_spec: DataSpec) -> dict[str, str]:
    """Return the configured path of each source."""
    paths = (
        data_spec.train_path,
        data_spec.test_path,
        data_spec.oil_path,
        data_spec.hol_path,
        data_spec.trans_path,
    )
    return dict(zip(SOURCES, paths, strict=True))


def read_lines(
    spark: SparkSession, paths: Mapping[str, str], quoted_line_breaks: bool = False
) -> DataFrame:
    """Read the raw lines of every source, in the schema that ``validate_lines`` expects.

    With ``quoted_line_breaks``, quoted fields may span lines, and a file that ends inside one
    raises ``DataValidationError``. Otherwise, an unclosed quote invalidates only its own line.
    """

    def read_source(source: str) -> DataFrame:
        if quoted_line_breaks and has_quoted_line_breaks(spark, paths[source]):
            raw_df = read_records(spark, paths[source])
        else:
            raw_df = spark.read.text(paths[source]).select(
                "_metadata.file_name", "value"
            )
        return raw_df.select(lit(source), "*").toDF("source", "file_name", "line")

    lines_df = reduce(
        DataFrame.unionByName, map_concurrently(spark, read_source, [*paths])
    )
    return lines_df.select(monotonically_increasing_id().alias("line_id"), "*")


def validate_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add a ``status`` to each data line and, if it is 'ok', the typed fields as ``record``.

    An invalid line gets the first error that applies: 'bad_shape', 'bad_date' or 'bad_number'.
    Headers, empty lines and unknown sources are skipped. Only invalid lines keep their raw text.
    """
    line, types = col("line"), layout.types()
    num_columns = _lookup_by_source(
        {source: len(layout.columns(source)) for source in layout.headers}
    )
    positions = _lookup_by_source(
        {source: layout.positions(source) for source in layout.headers}
    )
    raw_values = {name: get("_texts", index) for index, name in enumerate(types)}
    record = struct(
        *[
            parse_field(raw_values[name], dtype).alias(name)
            for name, dtype in types.items()
        ]
    )
    parsed_df = (
        lines_df.filter((line != "") & (line != _lookup_by_source(layout.headers)))
        .withColumn("_fields", split_fields(line, ","))
        .withColumn("_texts", select_fields(col("_fields"), positions))
        .withColumn("record", record)
    )
    parse_failures = [
        col("record")[name].isNull()
        & (raw_values[name] != ("NaN" if dtype == "double" else ""))
        for name, dtype in types.items()
        if dtype not in ("string", "date")
    ]
    status = (
        when(~array_size("_fields").eqNullSafe(num_columns), "bad_shape")
        .when(col("record")[layout.panel.date].isNull(), "bad_date")
        .when(reduce(or_, parse_failures, lit(False)), "bad_number")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return parsed_df.withColumn("status", status).select(
        "line_id",
        "source",
        "file_name",
        "status",
        when(~is_valid, line).alias("line"),
        when(is_valid, col("record")).alias("record"),
    )


def require_loadable(
    lines_df: DataFrame, validated_df: DataFrame, strict: bool
) -> None:
    """Raise ``ValueError`` if a source has no lines or, in strict mode, if a date is invalid."""
    sources_df = (
        lines_df.filter(col("source").isin(*SOURCES)).select("source").distinct()
    )
    if missing := set(SOURCES) - {row.source for row in sources_df.collect()}:
        raise ValueError(f"missing input sources: {', '.join(sorted(missing))}")
    if strict and (
        invalid_row := validated_df.filter(col("status") == "bad_date").first()
    ):
        raise ValueError(f"bad date in {invalid_row.file_name}: {invalid_row.line!r}")


def write_inputs(validated_df: DataFrame, layout: CsvLayout, output_dir: str) -> None:
    """Write the five typed tables and the rejected lines, making ``output_dir`` a data folder."""
    is_valid = col("status") == "ok"

    def get_valid_rows(source: str) -> DataFrame:
        fields = [col("record")[name].alias(name) for name in layout.columns(source)]
        return validated_df.filter(is_valid & (col("source") == source)).select(*fields)

    tables = {
        name: get_valid_rows(source)
        for source, name in get_source_paths(DataSpec()).items()
    }
    tables[REJECTED_TABLE] = validated_df.filter(~is_valid).drop("record")
    map_concurrently(
        validated_df.sparkSession,
        lambda name: write_table(tables[name], files.resolve_path(output_dir, name)),
        list(tables),
    )


def _lookup_by_source(values: Mapping[str, object]) -> Column:
    """Map the ``source`` column to its literal in ``values``, or to null for an unknown source."""
    source = col("source")
    return coalesce(
        *[when(source == name, lit(value)) for name, value in values.items()]
    )
