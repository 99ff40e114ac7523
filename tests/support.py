"""Helpers for building inputs and comparing results."""

import csv
import datetime as dt
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from panelcast import load_settings

SMALL_CONFIG_PATH = Path(__file__).parents[1] / "configs" / "small.yaml"


def day(offset):
    """Return the date ``offset`` days after Monday, 1 March 2021."""
    return dt.date(2021, 3, 1) + dt.timedelta(days=offset)


def make_panel(spark, series):
    """Build a panel DataFrame from ``{(store, family): [sales on day 0, day 1, ...]}``."""
    rows = [
        (day(offset), store, family, None if value is None else float(value), 0)
        for (store, family), values in series.items()
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion int",
    )


def column(df, name, order_by="date"):
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def make_settings(output_dir=None, strict=False, **overrides):
    """Load the small-model settings and apply per-section overrides."""
    base = load_settings(SMALL_CONFIG_PATH)
    sections = {
        name: replace(getattr(base, name), **values)
        for name, values in overrides.items()
    }
    return replace(
        base, output_dir=output_dir and str(output_dir), strict=strict, **sections
    )


@contextmanager
def session_conf(spark, conf):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_csv(directory):
    """Read a directory of CSV files with headers, in filename order, without using Spark."""
    parts = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


def run_sql(query, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order.

    Doubles are compared with relative and absolute tolerances of 1e-9.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys).cast(
        _make_nullable(actual.schema)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), f"nulls of {name}"
        )
        if name in exact_columns:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), name
            )
        else:
            np.testing.assert_allclose(
                _to_numpy(actual_col), _to_numpy(expected_col), 1e-9, 1e-9, err_msg=name
            )


def _make_nullable(schema):
    return pa.schema([(field.name, field.type) for field in schema])


def _to_numpy(values):
    non_null = values.drop_null()
    return (
        np.array(non_null.to_pylist())
        if pa.types.is_list(values.type)
        else non_null.to_numpy()
    )
