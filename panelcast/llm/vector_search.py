"""Exact maximum inner product search using a vector-approximation file (VA-file).

Each dimension is split into roughly equal-frequency cells, and a vector is approximated by its
cell indices (Weber, Schek and Blott, 1998). Scanning the approximations gives lower and upper
bounds on every score. With distance defined as the negated score, exact vectors are then read in
lower-bound order until no remaining candidate can displace the kth result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    desc,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
)

from panelcast.llm.vector_blocks import (
    BLOCK_COMPONENTS,
    to_matrix,
    select_top_k_per_group,
    limit_duplicates,
    cross_join_blocks,
)
from panelcast.llm.words import index_within_groups, utf8_bytes
from panelcast.operators.lookups import broadcast_if_small
from panelcast.operators.ordering import get_top_k
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import write_table

_RESULT_COLUMNS = ("query_id", "vec_id", "score")
# Maximum number of score bounds or exact vector components that a task processes at once.
_TILE_SIZE = 1 << 20


@dataclass(frozen=True)
class Grid:
    """Quantization grid in which cell c covers ``[marks[axis, c], marks[axis, c + 1])``."""

    marks: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, bits: int) -> Grid:
        """Fit cell boundaries at quantiles, with the outer ones enclosing all values and 0."""
        percentiles = [cell / 2**bits for cell in range(1, 2**bits)]
        min_value = least(F.min("x"), lit(0))
        max_value = greatest(F.max("x"), lit(0))
        quantiles = percentile_approx("x", percentiles, 16 * 2**bits)
        by_axis = vectors.select(posexplode("vector").alias("axis", "x")).groupBy(
            "axis"
        )
        rows = by_axis.agg(
            concat(array(min_value), quantiles, array(max_value + 1))
        ).collect()
        return cls(
            np.array([marks for _, marks in sorted(rows)] or [[0] * 2**bits + [1]])
        )

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return len(self.marks)

    @property
    def bits(self) -> int:
        """The number of bits per cell index."""
        return (self.marks.shape[1] - 2).bit_length()

    def widened(self, other: Grid) -> Grid:
        """Return a copy extended to cover ``other``, which must not have more dimensions."""
        marks = self.marks.copy()
        axes = slice(other.width)
        marks[axes, 0] = np.minimum(marks[axes, 0], other.marks[:, 0])
        marks[axes, -1] = np.maximum(marks[axes, -1], other.marks[:, -1])
        return Grid(marks)

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes containing its bit-packed cell indices."""
        cells = [
            np.searchsorted(m[1:], x, "right") for m, x in zip(self.marks, vectors.T)
        ]
        cells = np.stack(cells, axis=1).astype(np.uint8)[..., None]
        cell_bits = np.unpackbits(cells, axis=2, count=self.bits, bitorder="little")
        return np.packbits(
            cell_bits.reshape(len(vectors), self.width * self.bits), axis=1
        )

    def boxes(self, approximations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres and half-widths of the vectors' cells, padded for rounding error."""
        cell_bits = np.unpackbits(approximations, axis=1, count=self.width * self.bits)
        cell_bits = cell_bits.reshape(-1, self.width, self.bits)
        cells = np.packbits(cell_bits, axis=2, bitorder="little")[..., 0]
        low = self.marks[:, :-1]
        high = self.marks[:, 1:] - 1
        tolerance = (
            (self.width + 2) * np.finfo(float).eps * (np.abs(low) + np.abs(high))
        )
        axes = np.arange(self.width)
        return ((low + high) / 2)[axes, cells], ((high - low) / 2 + tolerance)[
            axes, cells
        ]


@dataclass(frozen=True)
class ApproximationFile:
    """VA-file index: a grid and a table of ``vec_id``, encoded ``cells`` and exact ``vector``."""

    grid: Grid
    rows: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, bits: int = 6) -> ApproximationFile:
        """Index the output of ``quantize_vectors``. ``bits`` per component affects only cost."""
        if not 1 <= bits <= 8:
            raise ValueError(f"a cell number takes from 1 to 8 bits, not {bits}")
        grid = Grid.fit(vectors, bits)
        return cls(grid, _with_grid_cells(vectors, grid))

    def updated(self, vectors: DataFrame) -> ApproximationFile:
        """Return a new index with the output of ``quantize_vectors`` upserted by ``vec_id``.

        Only the new vectors are encoded. The outer cells expand to cover them, so stored cells stay
        valid and searches stay exact, though a search reads more as vectors drift from the grid. If
        a vector has more dimensions than the grid, the index is rebuilt. Save the result to a new
        path.
        """
        retained_df = self.without(vectors).rows
        extent = Grid.fit(vectors, 1)
        if extent.width > self.grid.width:
            merged_df = retained_df.select("vec_id", "vector").union(
                vectors.select("vec_id", "vector")
            )
            return self.build(merged_df, self.grid.bits)
        grid = self.grid.widened(extent)
        return ApproximationFile(
            grid, retained_df.unionByName(_with_grid_cells(vectors, grid))
        )

    def without(self, ids: DataFrame) -> ApproximationFile:
        """Return the index minus each listed ``vec_id``. Null, duplicate or unknown ids are safe."""
        deleted_ids = broadcast_if_small(checkpoint(ids.select("vec_id").distinct()))
        return ApproximationFile(
            self.grid, self.rows.join(deleted_ids, "vec_id", "anti")
        )

    def save(self, path: str) -> None:
        """Write the table as Parquet, then the grid as JSON."""
        write_table(self.rows, f"{path}/rows")
        files.write_json(
            self.rows.sparkSession, f"{path}/marks.json", self.grid.marks.tolist()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ApproximationFile:
        """Load a saved index. Raises ``FileNotFoundError`` if it doesn't exist."""
        grid = Grid(np.array(files.read_json(spark, f"{path}/marks.json")))
        return cls(grid, spark.read.parquet(f"{path}/rows"))

    def search(
        self, queries: DataFrame, k: int = 5, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product, or all if there are fewer.

        Queries must also come from ``quantize_vectors``, which handles nulls and duplicate rows.
        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Rows with the query's own
        id are excluded, and ties go to the smaller id. Shorter or empty vectors are treated as
        zero-padded. The result is empty if there are no queries or no candidates.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        candidates_df = cross_join_blocks(
            queries.select("vec_id", "vector"),
            checkpoint(limit_duplicates(self.rows, k + 1)),
            partial(_search_block, self.grid, k),
            ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
            block_components,
        )
        ranked_df = get_top_k(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def refine_top_k(
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the row, column and exact score of each row's top ``k`` entries, given score bounds.

    Entries with bounds of negative infinity are excluded. Candidates are scored in batches across
    all rows: ``k`` per row at first, then half the number scored so far if that is larger.
    """
    threshold = (
        np.partition(lower, -k, axis=1)[:, [-k]] if lower.shape[1] >= k else -np.inf
    )
    rows, columns = np.nonzero(upper >= np.maximum(threshold, np.finfo(float).min))
    order = np.lexsort((-upper[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    top_k, num_scored = np.empty((3, 0), np.int64), 0
    while len(rows):
        batch_size = max(k, num_scored // 2)
        in_batch = index_within_groups(rows) < batch_size
        scored = [
            rows[in_batch],
            columns[in_batch],
            score_fn(rows[in_batch], columns[in_batch]),
        ]
        top_k = np.hstack([top_k, scored])
        num_scored = num_scored + batch_size
        top_k = top_k[:, select_top_k_per_group(top_k[0], top_k[2], top_k[1], k)]
        is_kth = index_within_groups(top_k[0]) == k - 1
        kth_score = np.full(len(upper), -np.inf)
        kth_score[top_k[0, is_kth]] = top_k[2, is_kth]
        is_candidate = ~in_batch & (upper[rows, columns] >= kth_score[rows])
        rows = rows[is_candidate]
        columns = columns[is_candidate]
    return top_k


def _with_grid_cells(vectors: DataFrame, grid: Grid) -> DataFrame:
    @arrow_udf("binary")
    def encode_cells(exact: pa.Array) -> pa.Array:
        packed = grid.approximate(to_matrix(exact, grid.width))
        return pa.array(map(bytes, packed), pa.binary())

    return vectors.select("vec_id", encode_cells("vector").alias("cells"), "vector")


def _search_block(grid: Grid, k: int, queries: pa.Table, block: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block):
        block = block.sort_by("vec_id")
        vec_ids = block["vec_id"].to_numpy()
        exact = block["vector"].combine_chunks()
        approximations, _ = utf8_bytes(block["cells"].combine_chunks())
        centres, radii = grid.boxes(approximations.reshape(len(block), -1))
        for tile in queries.to_batches(
            max(_TILE_SIZE // max(len(block), grid.width), 1)
        ):
            query_ids = tile["vec_id"].to_numpy()
            vectors = to_matrix(tile["vector"], grid.width)
            estimate = vectors @ centres.T
            margin = np.abs(vectors) @ radii.T
            estimate[query_ids[:, None] == vec_ids] = -np.inf
            score_fn = partial(_compute_exact_scores, vectors, exact)
            rows, columns, scores = refine_top_k(
                estimate - margin, estimate + margin, k, score_fn
            )
            results.append([query_ids[rows], vec_ids[columns], scores])
    return pa.table(list(np.hstack(results)), names=_RESULT_COLUMNS)


def _compute_exact_scores(
    queries: np.ndarray, exact: pa.Array, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    width = queries.shape[1]
    tiles = np.array_split(np.arange(len(rows)), len(rows) * width // _TILE_SIZE + 1)
    pairs = (
        (queries[rows[tile]], to_matrix(exact.take(columns[tile]), width))
        for tile in tiles
    )
    return np.concatenate([np.einsum("ij,ij->i", *pair) for pair in pairs])
