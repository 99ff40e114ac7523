"""Store history as one row per series and compute trailing features on read.

A materialized feature table is many times larger than its history, and Spark window functions
shuffle on every run. Storing each series as arrays avoids both costs on repeated reads.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.operators.lookups import join_lookup, get_unused_column_name
from panelcast.operators.slices import NUM_SLICES, build_slice_predicates, spread
from panelcast.operators.windows import WEEK, Trailing, add_trailing_features
from panelcast.panel import Panel
from panelcast.sources.scratch import staged_parts

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows to compute features for at a time, regardless of Arrow batch size.
CHUNK_ROWS = 40_000

# Keep row groups small: readers decode a whole group at once, and each row holds a full series.
_SERIES_WRITE_OPTIONS = {"parquet.block.size": 4 * 1024 * 1024}

# Identifies a feature independently of its name: (column, stat, rows, partial, is_pooled).
_FeatureDefinition = tuple[str, str, int, bool, bool]


def can_store_series(rows: DataFrame, panel: Panel) -> bool:
    """Check for series keys, a date-typed date column, a double target and a flat schema."""
    dtypes = dict(rows.dtypes)
    is_flat = not any("<" in dtype for dtype in dtypes.values())
    has_expected_types = (dtypes.get(panel.date), dtypes.get(panel.target)) == (
        "date",
        "double",
    )
    return bool(panel.keys) and is_flat and has_expected_types


@contextmanager
def stored_trailing(
    rows: DataFrame,
    panel: Panel,
    features: Sequence[Trailing],
    lookups: Mapping[tuple[str, ...], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the ``add_trailing_features`` result, left-joined to lookups on group keys and date.

    The DataFrame is only valid inside the ``with`` block. A lookup grouped by a subset of the
    series keys is packed into arrays and joined once per series, so a task holds at most one
    lookup entry per date for each group.
    """
    rows_per_slice = rows.count() // NUM_SLICES
    series_lookups = {}
    for group, lookup_df in lookups.items():
        if group and set(group) <= set(panel.keys):
            series_lookups[group] = lookup_df.dropna(subset=panel.date)
        else:
            rows = join_lookup(rows, lookup_df, [*group, panel.date])
    slice_keys = next(iter(series_lookups), panel.keys)
    slice_dfs = []
    for predicate in build_slice_predicates(slice_keys):
        partitioned_df = spread(rows.where(predicate), panel.keys, rows_per_slice)
        series_df = _pack_series(
            partitioned_df, panel.keys, panel.date, get_unused_column_name(rows, "days")
        )
        for group, lookup_df in series_lookups.items():
            lookup_df = lookup_df.where(predicate) if group == slice_keys else lookup_df
            name = get_unused_column_name(series_df, "calendar")
            packed_lookup_df = _pack_series(
                lookup_df.repartition(*group), group, panel.date, name
            ).hint("merge")
            series_df = series_df.join(packed_lookup_df, [*group], "left").select(
                *series_df.columns, name
            )
        slice_dfs.append(series_df)

    definitions = {
        f.name: (f.column, f.stat, f.rows, f.partial, f.is_pooled) for f in features
    }
    name_by_definition = {definition: name for name, definition in definitions.items()}
    fields = [
        *rows.select(*panel.keys, panel.date).schema,
        *rows.drop(*panel.row_key).schema,
    ]
    for group, lookup_df in series_lookups.items():
        fields += lookup_df.drop(*group, panel.date).schema
    feature_schema = add_trailing_features(rows, panel, features).schema
    passthrough_cols = [field.name for field in fields if field.name not in definitions]
    schema = StructType(fields).toNullable()
    for name in name_by_definition.values():
        schema.add(f"_{name}", feature_schema[name].dataType)
    unpack = partial(
        _unpack_series_batches,
        len(panel.keys),
        [*name_by_definition],
        to_arrow_schema(schema),
    )
    feature_cols = [
        col(f"_{name_by_definition[definition]}").alias(name)
        for name, definition in definitions.items()
    ]
    with staged_parts(slice_dfs, _SERIES_WRITE_OPTIONS) as staged_df:
        yield staged_df.mapInArrow(unpack, schema).select(
            *passthrough_cols, *feature_cols
        )


def _pack_series(
    rows: DataFrame, keys: Sequence[str], date: str, name: str
) -> DataFrame:
    """Collect each key's rows into a struct of date-sorted arrays, with the date field first."""
    columns = [date, *rows.drop(*keys, date).columns]
    grouped_df = rows.groupBy(*keys).agg(
        sort_array(collect_list(struct(*columns))).alias(name)
    )
    arrays = struct(*(col(name)[column].alias(column) for column in columns))
    return grouped_df.select(*keys, arrays.alias(name))


def _unpack_series_batches(
    n_keys: int,
    meanings: Sequence[_FeatureDefinition],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lookback = max((definition[2] for definition in meanings), default=0)
    for batch in filter(len, batches):
        lengths = batch.column(n_keys).field(0).value_lengths().to_numpy()
        chunk_size = max(int(CHUNK_ROWS / (lengths.mean() + lookback)), 1)
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            series_ids = np.repeat(
                np.arange(len(chunk)), lengths[start : start + chunk_size]
            )
            history, *lookups = (packed.flatten() for packed in chunk.columns[n_keys:])
            columns = [key.take(series_ids) for key in chunk.columns[:n_keys]]
            columns += [values.flatten() for values in history]
            for lookup_dates, *lookup_values in lookups:
                indices = _places(lookup_dates, series_ids, columns[n_keys])
                columns += [values.flatten().take(indices) for values in lookup_values]
            padded_series = {
                name: _PaddedSeries(
                    columns[schema.get_field_index(name)], series_ids, lookback
                )
                for name in {definition[0] for definition in meanings}
            }
            columns += [padded_series[name].feature(*args) for name, *args in meanings]
            yield pa.record_batch(columns, schema.names).cast(schema)


def _places(
    lookup_dates: pa.ListArray, series: np.ndarray, dates: pa.Array
) -> pa.Array:
    """Return the index of each (series, date) in the flattened lookup, or null if unmatched."""

    def encode_keys(series_ids: np.ndarray, key_dates: pa.Array) -> np.ndarray:
        return (series_ids << 32) + key_dates.cast(pa.int32()).fill_null(
            -(2**31)
        ).to_numpy()

    lookup_series_ids = np.repeat(
        np.arange(len(lookup_dates)), lookup_dates.value_lengths().fill_null(0)
    )
    lookup_keys = np.append(
        encode_keys(lookup_series_ids, lookup_dates.flatten()), np.iinfo(np.int64).max
    )
    row_keys = encode_keys(series, dates)
    indices = lookup_keys.searchsorted(row_keys)
    return pa.array(indices, mask=lookup_keys[indices] != row_keys)


class _PaddedSeries:
    """One column of several concatenated series, each left-padded with ``lookback`` NaNs.

    Padding stops windows from crossing series boundaries. Terms are summed in the same order as
    in ``add_trailing_features`` so that floating-point rounding matches.
    """

    def __init__(self, column: pa.Array, series: np.ndarray, lookback: int) -> None:
        self._places = np.arange(len(series)) + (series + 1) * lookback
        self._values = np.full(self._places[-1] + 1, np.nan)
        self._values[self._places] = column.to_numpy(zero_copy_only=False)
        self._known = ~np.isnan(self._values)
        self._filled = np.where(self._known, self._values, 0.0)
        self._seen = self._known.cumsum(dtype=float)
        self._variances: dict[int, np.ndarray] = {}

    def feature(
        self, stat: str, rows: int, is_partial: bool, is_pooled: bool
    ) -> pa.Array:
        """Compute the feature for every row; see ``Trailing``."""
        with np.errstate(all="ignore"):
            if stat == "lag":
                values, null_mask = _back(self._values, rows), ~_back(self._known, rows)
            else:
                values = (
                    self._pooled(stat, rows // WEEK)
                    if is_pooled
                    else self._plain(stat, rows)
                )
                null_mask = self._count(rows) < max(
                    1 if is_partial else rows, 1 + (stat == "std")
                )
        return pa.array(values.take(self._places), mask=null_mask.take(self._places))

    def _count(self, rows: int) -> np.ndarray:
        return _back(self._seen, 1) - _back(self._seen, rows + 1)

    def _sum(self, rows: int) -> np.ndarray:
        total = np.zeros_like(self._filled)
        for lag in range(rows, 0, -1):
            total[lag:] += self._filled[:-lag]
        return total

    def _variance(self, rows: int) -> np.ndarray:
        """Compute the rolling sample variance using Welford's algorithm (1962)."""
        if rows not in self._variances:
            count, mean, m2 = np.zeros((3, len(self._values)))
            for lag in range(rows, 0, -1):
                count += (is_valid := _back(self._known, lag))
                delta = (_back(self._filled, lag) - mean) * is_valid
                mean += (mean_update := delta / np.maximum(count, 1))
                m2 += delta * (delta - mean_update)
            self._variances[rows] = m2 / (count - 1)
        return self._variances[rows]

    def _plain(self, stat: str, rows: int) -> np.ndarray:
        if stat in ("sum", "mean"):
            return self._sum(rows) / (self._count(rows) if stat == "mean" else 1)
        if stat == "std":
            return np.sqrt(self._variance(rows))
        sorted_windows = np.sort(
            np.stack([_back(self._values, lag + 1) for lag in range(rows)], axis=1)
        )
        row_idx = np.arange(len(sorted_windows))
        last_idx = self._count(rows).astype(int) - 1
        if stat == "median":
            return (
                sorted_windows[row_idx, last_idx // 2]
                + sorted_windows[row_idx, (last_idx + 1) // 2]
            ) / 2
        return sorted_windows[row_idx, last_idx if stat == "max" else 0]

    def _pooled(self, stat: str, weeks: int) -> np.ndarray:
        weekly_sum = self._sum(WEEK)
        lags = range(0, weeks * WEEK, WEEK)
        if stat == "mean":
            return sum(_back(weekly_sum, lag) for lag in lags) / (WEEK * weeks)
        deltas = [_back(weekly_sum, lag) - weekly_sum for lag in lags[1:]]
        ss_within = (WEEK - 1) * sum(_back(self._variance(WEEK), lag) for lag in lags)
        ss_between = (
            sum(map(np.square, deltas)) - np.square(sum(deltas)) / weeks
        ) / WEEK
        return np.sqrt((ss_within + ss_between) / (WEEK * weeks - 1))


def _back(values: np.ndarray, lag: int) -> np.ndarray:
    """Shift the values right by ``lag`` positions, padding with zeros."""
    return np.concatenate([np.zeros(lag, values.dtype), values[: len(values) - lag]])
