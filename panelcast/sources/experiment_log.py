"""The experiment log: one record per completed run, with a flexible schema."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    split,
    struct,
    to_json,
    to_timestamp_ntz,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DoubleType, MapType, StructField, StructType

from panelcast.functions.csv_fields import (
    parse_field,
    select_fields,
    split_fields,
    split_records,
)
from panelcast.functions.values import known, explode_variants, replace_nan_with_null
from panelcast.sources import files
from panelcast.sources.csv_records import read_sections
from panelcast.sources.stored import AppendOnlyTable

LOGGED_AT = "logged_at"

# Columns logged by training and backtest runs.
RECORD_TYPES = {
    "project": "string",
    "dataset": "string",
    "target": "string",
    "model": "string",
    "model_params": "string",
    "cv_splits": "int",
    "cv_step": "int",
    "cv_horizon": "int",
    "holdout_days": "int",
    "rmse": "double",
    "mae": "double",
    "smape": "double",
    "git": "string",
    "notes": "string",
    "cv_log_path": "string",
}

# Unlike imported records, those logged by this library also have a run ID and a workflow stage.
_BUILTIN_FIELD_TYPES = {"run_id": "bigint", **RECORD_TYPES, "stage": "string"}
RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _BUILTIN_FIELD_TYPES.items()
)

_RECORD, _TYPES = "record", "record_types"
_STORAGE_SCHEMA = f"{LOGGED_AT} timestamp_ntz, {_RECORD} variant, {_TYPES} string"

_CSV_TYPES = {**RECORD_TYPES, "timestamp": "timestamp_ntz"}
_SEPARATORS = (",", ";")
_SKIPPED_RECORDS_COL = "_skipped_records"


class ExperimentLog:
    """An append-only registry of runs. Existing records are never rewritten.

    Each record is stored as a single ``VARIANT`` along with its original schema. Appends are thus
    independent of existing records, and fields may be added, dropped or change type.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendOnlyTable(spark, path)

    def append(self, records_df: DataFrame, name: str | None = None) -> None:
        """Append records with a UTC timestamp. Passing a batch ``name`` makes this idempotent.

        Structs and maps are stored as JSON strings, and NaN as null.
        """
        nested_fields = [
            f for f in records_df.schema if isinstance(f.dataType, StructType | MapType)
        ]
        flat_df = replace_nan_with_null(records_df).withColumns(
            {field.name: _to_json(field) for field in nested_fields}
        )
        now = to_timestamp_ntz(
            lit(f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d %H:%M:%S}")
        )
        self._table.append(_serialize_records(flat_df.withColumn(LOGGED_AT, now)), name)

    def read(self) -> DataFrame:
        """Read all records, merging their schemas. A missing log reads as empty.

        A field whose type never changed keeps that type. On a type conflict, a ``RECORD_TYPES``
        field is cast to its declared type (null if the cast fails), and any other is a ``VARIANT``.
        """
        stored_df = self._stored()
        types_by_field = defaultdict(set)
        schemas = sorted(
            row[0] for row in stored_df.select(_TYPES).distinct().collect()
        )
        for schema in map(json.loads, schemas) if schemas else [_BUILTIN_FIELD_TYPES]:
            for name, dtype in schema.items():
                types_by_field[name].add(dtype)

        def get_typed_field(name: str) -> Column:
            dtype = (
                min(types_by_field[name])
                if len(types_by_field[name]) == 1
                else _BUILTIN_FIELD_TYPES.get(name, "variant")
            )
            return _get_variant_field(name, dtype).alias(name)

        return stored_df.select(*map(get_typed_field, types_by_field), LOGGED_AT)

    def values(self, fields: Sequence[str]) -> DataFrame:
        """Unpivot ``fields`` to one row per record and ``field``, with its original ``value``.

        ``kind`` is 'number', 'text', 'missing' for a null or absent value, or 'other'. Numbers are
        also returned in ``number_value``, and strings, even numeric ones, in ``text_value``.
        """
        field_values = explode_variants(
            {"field": name, "value": _get_variant_field(name, "variant")}
            for name in fields
        )
        value = col("value")
        kind = col("kind")
        stored_type = schema_of_variant("value")
        kind_expr = (
            when(value.isNull() | is_variant_null(value), "missing")
            .when(stored_type == "STRING", "text")
            .when(stored_type.rlike("^(BIGINT|FLOAT|DOUBLE|DECIMAL)"), "number")
            .otherwise("other")
        )
        unpivoted_df = self._stored().select(
            _get_variant_field("run_id", "bigint").alias("run_id"),
            LOGGED_AT,
            field_values,
        )
        return unpivoted_df.withColumn("kind", kind_expr).withColumns(
            {
                "number_value": when(kind == "number", value.try_cast("double")),
                "text_value": when(kind == "text", value.try_cast("string")),
            }
        )

    def _stored(self) -> DataFrame:
        """Read records in the storage schema. Batches of plain columns are serialized on read."""
        if not self._table.batches():
            return self._table.read(_STORAGE_SCHEMA)
        df = self._table.read()
        storage_columns = StructType.fromDDL(_STORAGE_SCHEMA).names
        if set(df.columns) == set(storage_columns):
            return df
        if _RECORD not in df.columns:
            return _serialize_records(df)
        unserialized_df = df.filter(isnull(_TYPES)).drop(_RECORD, _TYPES)
        return (
            df.filter(isnotnull(_TYPES))
            .select(*storage_columns)
            .union(_serialize_records(unserialized_df))
        )


def _serialize_records(records_df: DataFrame) -> DataFrame:
    types = {
        name: dtype
        for name, dtype in records_df.dtypes
        if name != LOGGED_AT and dtype != "void"
    }
    record = to_variant_object(struct(*(col(f"`{name}`") for name in types)))
    return records_df.select(
        LOGGED_AT, record.alias(_RECORD), lit(json.dumps(types)).alias(_TYPES)
    )


def _get_variant_field(name: str, dtype: str) -> Column:
    return try_variant_get(_RECORD, f'$["{name}"]', dtype)


def read_log_files(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a CSV log, or a folder of them, as input for ``parse_log_files`` with ``quoted_breaks``.

    A large file is read in parallel and yields multiple rows. A missing path yields no rows.
    """
    paths = [path] if files.exists(spark, path) else []
    return read_sections(spark, paths, separator).select(
        col("file").alias("file_id"),
        "file_name",
        lit(separator).alias("sep"),
        "content",
        col("skipped").alias(_SKIPPED_RECORDS_COL),
    )


def parse_log_files(log_files_df: DataFrame, quoted_breaks: bool = False) -> DataFrame:
    """Parse CSV logs, given as rows of ``file_id``, ``sep`` and ``content``, into typed records.

    Column positions come from each file's header. Lines that are empty, incorrectly quoted or have
    more fields than the header are skipped, shorter ones are padded, and unparseable values become
    null. With ``quoted_breaks``, a record may end with CRLF and contain quoted line breaks, and
    ``line_nbr`` counts it as one line.
    """
    content = col("content")
    records = (
        _split_by_separator(split_records, content)
        if quoted_breaks
        else split(content, "\n")
    )
    positions = transform(
        lit(list(_CSV_TYPES)),
        lambda name: array_position("_header", name).cast("int") - 1,
    )
    lines_df = (
        log_files_df.filter(col("sep").isin(*_SEPARATORS))
        .withColumn("content", records)
        .withColumn("_header", _split_by_separator(split_fields, get(content, 0)))
        .withColumns({"_positions": positions, "_width": array_size("_header")})
        .select("*", posexplode(content).alias("_index", "_line"))
        .filter((col("_index") > 0) & (col("_line") != ""))
        .drop("content", "_header")
        # One file may contain most of the lines, so repartition before parsing to avoid skew.
        .repartition("file_id", "_index")
    )
    parsed_columns = {
        name: parse_field(get("_texts", index), dtype, zero_fraction=True)
        for index, (name, dtype) in enumerate(_CSV_TYPES.items())
    }
    parsed_columns[LOGGED_AT] = parsed_columns.pop("timestamp")
    line_offset = (
        col(_SKIPPED_RECORDS_COL).cast("int")
        if _SKIPPED_RECORDS_COL in log_files_df.columns
        else 0
    )
    # The explode blocks predicate pushdown, so lines are split into fields only after the shuffle.
    return (
        lines_df.withColumn(
            "_fields", explode(array(_split_by_separator(split_fields, col("_line"))))
        )
        .filter(array_size("_fields") <= col("_width"))
        .withColumn("_texts", select_fields(col("_fields"), col("_positions")))
        .withColumns({"line_nbr": col("_index") + 1 + line_offset, **parsed_columns})
        .select("file_id", "line_nbr", *parsed_columns)
    )


def _split_by_separator(
    split_fn: Callable[[Column, str], Column], text: Column
) -> Column:
    return coalesce(
        *[when(col("sep") == sep, split_fn(text, sep)) for sep in _SEPARATORS]
    )


def _to_json(field: StructField) -> Column:
    """Serialize the column to a JSON string, omitting struct fields that are null or NaN."""
    value = col(field.name)
    if isinstance(field.dataType, StructType):
        for subfield in field.dataType:
            if isinstance(subfield.dataType, DoubleType):
                value = value.withField(
                    subfield.name, known(col(field.name)[subfield.name])
                )
    return to_json(value, {"ignoreNullFields": "true"})
