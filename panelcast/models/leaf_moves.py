"""Regularized leaf updates for fitted trees, batching many trees and penalties per pass.

A leaf's update is the sum of its rows' residuals, soft-thresholded by alpha, divided by its row
count plus lambda. Those residuals depend on the updates of all earlier trees, but only linearly,
through the number of rows the leaf shares with each earlier leaf. One pass collects these
co-occurrence counts for a batch of trees, giving exactly the same updates as one pass per tree.
The counts don't depend on the penalties, so they are reused for all regularization strengths.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A (reg_alpha, reg_lambda) pair.
RegularizationStrength = tuple[float, float]

# A pass handles as many trees as both limits allow, and at least one. Work per row is quadratic in
# the number of trees, and the collected result is quadratic in the number of leaves (up to 8 MB).
TREES_PER_PASS, LEAVES_PER_PASS = 16, 1024


def compute_leaf_updates(
    rows: DataFrame,
    leaf_counts: Sequence[int],
    learning_rates: Sequence[float],
    strengths: Sequence[RegularizationStrength],
) -> list[np.ndarray]:
    """Compute each tree's updates by leaf and strength, scaled by its learning rate.

    ``leaf_counts`` is the number of leaves per tree. Each row holds its leaf indices in ``leaves``
    and its ``residuals``, either one per strength or one for all. Empty leaves get a zero update.
    """
    (reg_alpha, reg_lambda), updates = np.array(strengths, float).T, []
    batch_size = min(max(LEAVES_PER_PASS // max(leaf_counts), 1), TREES_PER_PASS)
    for start in range(0, len(leaf_counts), batch_size):
        stats_by_tree = _collect_leaf_stats(
            rows, updates, leaf_counts[start : start + batch_size], len(strengths)
        )
        for rate, stats in zip(learning_rates[start:], stats_by_tree):
            count, residual_sum, cooccurrences = np.split(
                stats, [1, 1 + len(strengths)], axis=1
            )
            if prior_updates := updates[start:]:
                residual_sum = residual_sum - cooccurrences @ np.vstack(prior_updates)
            updates.append(
                rate
                * (residual_sum - residual_sum.clip(-reg_alpha, reg_alpha))
                / np.maximum(count + reg_lambda, 1)
            )
    return updates


def path_sums(by_tree: Sequence[np.ndarray], leaves: np.ndarray) -> np.ndarray | int:
    """Sum each row's leaf values over the first ``len(by_tree)`` trees, or return 0 for none."""
    return sum(values.take(indices, axis=0) for values, indices in zip(by_tree, leaves))


def by_position(lists: pa.Array) -> np.ndarray:
    """Transpose equal-length Arrow lists into a matrix with one row per list position."""
    return lists.flatten().to_numpy().reshape(len(lists), -1).T.copy()


def _collect_leaf_stats(
    rows: DataFrame,
    moves: Sequence[np.ndarray],
    leaf_counts: Sequence[int],
    n_strengths: int,
) -> list[np.ndarray]:
    """Collect per-leaf row counts, residual sums and co-occurrence counts for the next trees.

    Residuals are taken after applying the earlier updates in ``moves``.
    """
    shapes = [
        (n_leaves, 1 + n_strengths + sum(leaf_counts[:tree]))
        for tree, n_leaves in enumerate(leaf_counts)
    ]
    partials_df = rows.mapInArrow(
        partial(_aggregate_partition_stats, [*moves], shapes),
        "tree long, leaf long, sums array<double>",
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
    totals_table = partials_df.groupBy("tree", "leaf").agg(total).toArrow()
    stats_by_tree = [*map(np.zeros, shapes)]
    for tree, leaf, sums in zip(
        *(column.to_numpy() for column in totals_table.columns)
    ):
        stats_by_tree[tree][leaf] = sums
    return stats_by_tree


def _aggregate_partition_stats(
    moves: Sequence[np.ndarray],
    shapes: Sequence[tuple[int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stats_by_tree = [*map(np.zeros, shapes)]
    n_strengths = shapes[0][1] - 1
    for batch in filter(len, batches):
        leaves = by_position(batch["leaves"])
        residuals = by_position(batch["residuals"]) - np.transpose(
            path_sums(moves, leaves)
        )
        residuals = np.broadcast_to(residuals, (n_strengths, len(batch)))
        trees = [
            (indices, len(stats))
            for indices, stats in zip(leaves[len(moves) :], stats_by_tree)
        ]
        for tree, (indices, size) in enumerate(trees):
            sums = [
                np.bincount(indices, weights, size) for weights in (None, *residuals)
            ]
            cooccurrences = [
                np.bincount(
                    indices * prior_size + prior_indices, minlength=size * prior_size
                ).reshape(size, prior_size)
                for prior_indices, prior_size in trees[:tree]
            ]
            stats_by_tree[tree] += np.column_stack([*sums, *cooccurrences])
    for tree, stats in enumerate(stats_by_tree):
        nonempty_leaves = np.flatnonzero(stats[:, 0])
        offsets = np.arange(len(nonempty_leaves) + 1) * stats.shape[1]
        sums = pa.ListArray.from_arrays(offsets, stats[nonempty_leaves].ravel())
        yield pa.record_batch(
            {
                "tree": np.full(len(nonempty_leaves), tree),
                "leaf": nonempty_leaves,
                "sums": sums,
            }
        )
