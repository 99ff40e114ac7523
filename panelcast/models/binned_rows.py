"""Training rows as compressed blocks of bin indices, and the histograms used to grow trees.

A split only compares a feature with a threshold, so one byte per feature is enough. Blocks are
written to the shared directory and streamed through the tasks. Executors never cache them, so the
memory used by a fit is independent of the row count.

Overlapping subsets of the rows, such as folds, share the same blocks. The blocks are binned on the
union of all subsets' thresholds, and each subset merges the stored bins into its own on read.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    rand,
    when,
)

from panelcast.sources.scratch import staged

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 50_000

_BLOCK_SCHEMA = "n_rows long, n_bytes long, content binary"

# Each block is one large, already compressed value, and readers buffer a whole row group.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# The role of a stored row in a subset: training, holdout or excluded.
_LEARNING, _HELD_BACK, _ABSENT = range(3)

Batches = Iterator[pa.RecordBatch]


@dataclass
class Node:
    """A tree node with its training row count (``rows``) and ``mean`` residual.

    A leaf adds ``rate * mean`` to the prediction. An internal node routes a row to its first child
    if ``goes_left`` is true for the row's bin of the ``split_input`` feature.
    """

    rate: float
    rows: float = 0.0
    mean: float = 0.0
    gain: float = -1.0
    split_input: int = -1
    goes_left: np.ndarray | None = None
    children: tuple[Node, ...] = ()

    def deal(
        self, block: _Block, rows: np.ndarray
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Route the rows through this subtree and yield each leaf with its row indices."""
        if not self.children:
            yield self, rows
            return
        left_mask = self.goes_left.take(block.bins(self.split_input, rows))
        for child, mask in zip(self.children, (left_mask, ~left_mask)):
            yield from child.deal(block, rows.compress(mask))


@dataclass(frozen=True)
class _View:
    """A subset's view of the blocks. ``merged`` maps stored to subset bins where they differ."""

    stored_sizes: Sequence[int]
    part: int
    merged: Mapping[int, np.ndarray]


@dataclass(frozen=True)
class _Block:
    """A decompressed block, as read by one subset."""

    number: int
    residuals: np.ndarray
    stored_bins: np.ndarray
    roles: np.ndarray
    merged: Mapping[int, np.ndarray]

    def bins(self, feature_idx: int, rows: np.ndarray) -> np.ndarray:
        """Return one feature's bins at the given row indices."""
        stored = self.stored_bins[feature_idx].take(rows)
        return (
            self.merged[feature_idx].take(stored)
            if feature_idx in self.merged
            else stored
        )

    def left_by(self, trees: Sequence[Node], rows: np.ndarray) -> np.ndarray:
        """Return the residuals at the given row indices after applying the trees."""
        residuals = self.residuals.copy()
        for tree in trees:
            for leaf, leaf_rows in tree.deal(self, rows):
                residuals[leaf_rows] -= leaf.rate * leaf.mean
        return residuals.take(rows)


@dataclass(frozen=True)
class BinnedRows:
    """Stored blocks of binned rows. Feature ``i`` has ``sizes[i]`` bins split at ``thresholds[i]``.

    Unordered categorical features have no thresholds because their codes are used as bins.
    """

    blocks: DataFrame
    sizes: Sequence[int]
    thresholds: Mapping[int, np.ndarray]
    view: _View

    def histograms(
        self,
        trees: Sequence[Node],
        leaves: Sequence[Node],
        share: float,
        seed: Sequence[int],
    ) -> np.ndarray:
        """Compute per-bin row counts and residual sums for the given leaves of the last tree.

        Residuals are taken after the preceding trees. ``share`` is the sampling fraction, and the
        sample is deterministic for a given seed. Partial histograms are summed in a shuffle, so
        only one per leaf is collected.
        """
        build_fn = partial(
            _build_histograms, self.view, self.sizes, trees, leaves, share, seed
        )
        partials_df = self.blocks.mapInArrow(build_fn, "leaf long, sums array<double>")
        total = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
        leaf_totals = partials_df.groupBy("leaf").agg(total).toArrow()
        histograms = np.zeros((len(leaves), 2, sum(self.sizes)))
        for leaf, sums in zip(*(column.to_numpy() for column in leaf_totals.columns)):
            histograms[leaf] = sums.reshape(2, -1)
        return histograms

    def held_back_error(self, trees: Sequence[Node]) -> float:
        """Return the sum of squared residuals on the holdout rows after applying the trees."""
        return self.error(trees, [_HELD_BACK])

    def error(
        self, trees: Sequence[Node], roles: Sequence[int] = (_LEARNING, _HELD_BACK)
    ) -> float:
        """Return the sum of squared residuals after applying the trees, on all rows by default."""
        sse_fn = partial(_sum_squared_residuals, self.view, trees, roles)
        return (
            self.blocks.mapInArrow(sse_fn, "squares double")
            .agg(F.sum("squares"))
            .first()[0]
        )

    @contextmanager
    def after(self, trees: Sequence[Node]) -> Iterator[BinnedRows]:
        """Yield the rows with residuals updated by the trees, stored until the context exits."""
        update_fn = partial(_update_residuals, self.view, self.sizes, trees)
        with _stored(self.blocks.mapInArrow(update_fn, _BLOCK_SCHEMA)) as blocks:
            yield replace(self, blocks=blocks, view=_View(self.sizes, 0, {}))


@contextmanager
def binned_rows(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    parts: Sequence[Column],
    held_back: Column,
    categories: Mapping[int, int],
    max_bins: int,
    seed: int,
    counts: Sequence[int] | None = None,
) -> Iterator[list[BinnedRows]]:
    """Yield a binned subset per condition in ``parts``, sharing storage until the context exits.

    ``categories`` gives the cardinality of each unordered feature. A subset's thresholds are
    computed from its own rows only. Pass each subset's non-holdout row count as ``counts``, if
    known, to skip a pass over the data.
    """
    value_cols = [
        col(name).cast("double").alias(f"_{i}")
        for i, name in enumerate([*inputs, label])
    ]
    parts = [coalesce(part, lit(False)) for part in parts]
    train_df = rows.filter(~held_back)
    counts = [
        max(count, 1) for count in counts or train_df.agg(*map(count_if, parts)).first()
    ]
    sampled_edges = _sample_thresholds(
        train_df, value_cols[:-1], parts, counts, max_bins, seed
    )
    ordered_features = [i for i in range(len(inputs)) if i not in categories]
    subset_edges = [
        {i: edges.get(i, np.empty(0)) for i in ordered_features}
        for edges in sampled_edges
    ]
    all_edges = {
        i: np.unique(np.concatenate([edges[i] for edges in subset_edges]))
        for i in ordered_features
    }

    def count_bins(thresholds: Mapping[int, np.ndarray]) -> list[int]:
        return [categories.get(i) or len(thresholds[i]) + 1 for i in range(len(inputs))]

    def build_view(part: int) -> _View:
        dtype = _get_bin_dtype(count_bins(subset_edges[part]))
        bin_mappings = {
            i: edges.searchsorted(np.append(all_edges[i], np.inf)).astype(dtype)
            for i, edges in subset_edges[part].items()
            if not np.array_equal(edges, all_edges[i])
        }
        return _View(count_bins(all_edges), part, bin_mappings)

    flag_cols = [flag.alias(f"flag_{i}") for i, flag in enumerate([held_back, *parts])]
    raw_df = rows.select(*value_cols, *flag_cols)
    with _stored(
        raw_df.mapInArrow(
            partial(_bin_batches, count_bins(all_edges), all_edges), _BLOCK_SCHEMA
        )
    ) as blocks:
        yield [
            BinnedRows(blocks, count_bins(edges), edges, build_view(part))
            for part, edges in enumerate(subset_edges)
        ]


def _sample_thresholds(
    rows: DataFrame,
    feature_cols: Sequence[Column],
    parts: Sequence[Column],
    counts: Sequence[int],
    max_bins: int,
    seed: int,
) -> list[dict[int, np.ndarray]]:
    """Estimate quantiles from about ``max(max_bins**2, 10_000)`` rows per subset, as in MLlib."""
    sample_size = max(max_bins**2, 10_000)
    subset_ids = [
        when(part & (col("_draw") < sample_size / count), subset_id)
        for subset_id, (part, count) in enumerate(zip(parts, counts, strict=True))
    ]
    sampled_df = rows.withColumn("_draw", rand(seed)).filter(
        coalesce(*subset_ids).isNotNull()
    )
    tagged_df = sampled_df.select(
        F.array(*feature_cols).alias("all"), explode(F.array(*subset_ids)).alias("part")
    )
    long_df = tagged_df.dropna(subset="part").select(
        "part", posexplode("all").alias("input", "value")
    )

    def compute_group_edges(group: pa.Table) -> pa.Table:
        bin_limit = min(max_bins, counts[group["part"][0].as_py()])
        edges = pa.array(
            [_compute_thresholds(group["value"].to_numpy(), bin_limit)],
            pa.list_(pa.float64()),
        )
        return pa.table(
            {"part": group["part"][:1], "input": group["input"][:1], "at": edges}
        )

    thresholds = [{} for _ in parts]
    schema = "part int, input int, at array<double>"
    for part, feature_idx, edges in (
        long_df.groupBy("part", "input")
        .applyInArrow(compute_group_edges, schema)
        .collect()
    ):
        thresholds[part][feature_idx] = np.array(edges)
    return thresholds


@contextmanager
def _stored(blocks: DataFrame) -> Iterator[DataFrame]:
    numbered_df = blocks.withColumn("number", monotonically_increasing_id())
    with staged(numbered_df, _BLOCK_WRITE_OPTIONS) as staged_df:
        yield staged_df


def _compute_thresholds(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values that give roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    cum_counts = counts.cumsum().tolist()
    if len(midpoints) < max_bins:
        return midpoints
    thresholds, stride = [], len(values) / max_bins
    target = stride
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            thresholds.append(midpoint)
            target += stride
    return thresholds


def _get_bin_dtype(sizes: Sequence[int]) -> np.dtype:
    return np.min_scalar_type(max(sizes) - 1)


def _pack_block(
    residuals: np.ndarray, bins: np.ndarray, roles: np.ndarray
) -> pa.RecordBatch:
    content = b"".join(array.tobytes() for array in (residuals, bins, roles))
    block = [
        [len(residuals)],
        [len(content)],
        [pa.compress(content, "zstd", asbytes=True)],
    ]
    return pa.record_batch(block, ["n_rows", "n_bytes", "content"])


def _unpack_blocks(view: _View, batches: Batches) -> Iterator[_Block]:
    dtype = _get_bin_dtype(view.stored_sizes)
    n_features = len(view.stored_sizes)
    for batch in batches:
        for n_rows, n_bytes, content, block_id in zip(*batch.columns):
            n = n_rows.as_py()
            buffer = pa.decompress(content.as_buffer(), n_bytes.as_py(), "zstd")
            residuals = np.frombuffer(buffer, float, n)
            bins = np.frombuffer(buffer, dtype, n * n_features, 8 * n).reshape(-1, n)
            roles = np.frombuffer(
                buffer, np.uint8, n, 8 * n + bins.nbytes + view.part * n
            )
            yield _Block(block_id.as_py(), residuals, bins, roles, view.merged)


def _bin_batches(
    sizes: Sequence[int], thresholds: Mapping[int, np.ndarray], batches: Batches
) -> Batches:
    pending = []
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        inputs, (labels, is_holdout, *subset_masks) = (
            columns[: len(sizes)],
            columns[len(sizes) :],
        )
        if not all(np.isfinite(values).all() for values in (*inputs, labels)):
            raise ValueError("training rows must not hold missing or infinite values")
        bins = np.empty((len(sizes), len(batch)), _get_bin_dtype(sizes))
        for i, values in enumerate(inputs):
            if i not in thresholds and values.min() < 0:
                raise ValueError("training rows must not hold missing categories")
            bins[i] = thresholds[i].searchsorted(values) if i in thresholds else values
        pending.append(
            (labels, bins, np.where(subset_masks, is_holdout, _ABSENT).astype(np.uint8))
        )
        if sum(len(chunk[0]) for chunk in pending) >= BLOCK_ROWS:
            yield _pack_block(*map(np.hstack, zip(*pending)))
            pending = []
    if pending:
        yield _pack_block(*map(np.hstack, zip(*pending)))


def _update_residuals(
    view: _View, sizes: Sequence[int], trees: Sequence[Node], batches: Batches
) -> Batches:
    for block in _unpack_blocks(view, batches):
        if len(rows := np.flatnonzero(block.roles != _ABSENT)):
            bins = np.array(
                [block.bins(i, rows) for i in range(len(sizes))], _get_bin_dtype(sizes)
            )
            yield _pack_block(block.left_by(trees, rows), bins, block.roles.take(rows))


def _sum_squared_residuals(
    view: _View, trees: Sequence[Node], roles: Sequence[int], batches: Batches
) -> Batches:
    for block in _unpack_blocks(view, batches):
        residuals = block.left_by(trees, np.flatnonzero(np.isin(block.roles, roles)))
        yield pa.record_batch({"squares": [np.square(residuals).sum()]})


def _build_histograms(
    view: _View,
    sizes: Sequence[int],
    trees: Sequence[Node],
    leaves: Sequence[Node],
    share: float,
    seed: Sequence[int],
    batches: Batches,
) -> Batches:
    *previous_trees, current_tree = trees
    # Accumulate row counts in the real part and residuals in the imaginary part, in a single pass.
    histograms = [np.zeros(len(leaves) * size, complex) for size in sizes]
    for block in _unpack_blocks(view, batches):
        is_sampled = (
            np.random.default_rng([*seed, block.number]).random(len(block.roles))
            < share
        )
        train_rows = np.flatnonzero(is_sampled & (block.roles == _LEARNING))
        rows_by_leaf = {
            id(leaf): indices for leaf, indices in current_tree.deal(block, train_rows)
        }
        leaf_rows = [rows_by_leaf[id(leaf)] for leaf in leaves]
        rows, leaf_indices = np.concatenate(leaf_rows), np.repeat(
            np.arange(len(leaves)), [*map(len, leaf_rows)]
        )
        increments = 1 + 1j * block.left_by(previous_trees, rows)
        leaf_offsets = {size: leaf_indices * size for size in set(sizes)}
        for feature_idx, (size, histogram) in enumerate(zip(sizes, histograms)):
            np.add.at(
                histogram,
                leaf_offsets[size] + block.bins(feature_idx, rows),
                increments,
            )
    by_leaf = np.concatenate(
        [histogram.reshape(len(leaves), -1) for histogram in histograms], axis=1
    )
    list_offsets = np.arange(len(leaves) + 1) * 2 * sum(sizes)
    sums = pa.ListArray.from_arrays(
        list_offsets, np.hstack([by_leaf.real, by_leaf.imag]).ravel()
    )
    yield pa.record_batch({"leaf": np.arange(len(leaves)), "sums": sums})
