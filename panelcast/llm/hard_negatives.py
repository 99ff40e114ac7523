"""Hard negative mining: build (anchor, positive, negative) triplets for contrastive training.

A negative that scores as high as the positive is likely mislabelled, and one far below gives no
training signal, so negatives are drawn from a percentage range of the positive's score. Scores are
exact integer dot products, computed over tiles of anchors and candidates. One pass finds the
positives and a second finds their negatives. Each candidate block yields top-k heaps, which Spark
merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, struct

from panelcast.llm.strassen import multiply
from panelcast.llm.vector_blocks import (
    BLOCK_COMPONENTS,
    to_matrix,
    select_top_k_per_group,
    limit_duplicates,
    cross_join_blocks,
    get_max_dimension,
)
from panelcast.operators.ordering import get_top_k
from panelcast.sources.scratch import checkpoint

_INT64_INFO = np.iinfo(np.int64)
_PAIR_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_TRIPLET_COLUMNS = (*_PAIR_COLUMNS, "negative_id", "negative_score")


@dataclass(frozen=True)
class MiningSpec:
    """Settings for mining up to ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score,
    inclusive. Block, tile and Strassen leaf sizes affect performance only.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    block_components: int = BLOCK_COMPONENTS
    tile_anchors: int = 128
    tile_candidates: int = 2048
    leaf: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.tile_anchors, self.tile_candidates)
            < 1
        ):
            raise ValueError(f"{self} needs positive counts and tile sizes")


class TopKHeaps:
    """A collection of ``count`` bounded heaps, each retaining its top ``size`` entries.

    Entries are ranked by score descending, then id ascending. This is a total order, so merging
    partial heaps gives the same result as pushing all entries into a single heap.
    """

    def __init__(self, count: int, size: int) -> None:
        self._size = size
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(count)]
        self._floors = np.full((count, 1), _INT64_INFO.min)

    def offer(self, scores: np.ndarray, eligible: np.ndarray, ids: np.ndarray) -> None:
        """Push each row's eligible entries onto its heap, skipping any that can't make the top k."""
        k = self._size
        eligible = eligible & (scores >= self._floors)
        if np.count_nonzero(eligible) > 4 * k * len(scores):
            partitioned = np.partition(
                np.where(eligible, scores, _INT64_INFO.min), -k, axis=1
            )
            eligible &= scores >= partitioned[:, [-k]]
        rows, columns = np.nonzero(eligible)
        entries = np.stack([rows, scores[rows, columns], ids[columns]])
        for row, score, vec_id in entries[
            :, select_top_k_per_group(*entries, k)
        ].T.tolist():
            heap = self._heaps[row]
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == k:
                self._floors[row] = heap[0][0]

    def entries(self) -> np.ndarray:
        """Return all entries as a 3 x N array of heap indices, ids and scores."""
        entries = [
            (i, -negated_id, score)
            for i, heap in enumerate(self._heaps)
            for score, negated_id in heap
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T


def mine_hard_negatives(
    anchors: DataFrame, vectors: DataFrame, spec: MiningSpec = MiningSpec()
) -> DataFrame:
    """Find the top negatives within the score range of each pair from ``find_top_positives``.

    Both inputs are labelled outputs of ``quantize_vectors``, which handles nulls and duplicates.
    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id`` and
    both scores.

    Negatives have a different label from the anchor. They are ranked by score descending, with ties
    broken by the smaller id. A positive that scores below 0 has an empty range and produces no rows,
    as does an anchor without positives. Shorter or empty vectors are treated as zero-padded. Other
    columns are ignored, and empty input gives empty output.
    """
    anchors, vectors = (
        df.select("vec_id", "label", "vector") for df in (anchors, vectors)
    )
    candidates = checkpoint(
        limit_duplicates(vectors, max(spec.positives + 1, spec.negatives))
    )
    positives_agg = collect_list(struct("positive_id", "positive_score")).alias(
        "positives"
    )
    positives = find_top_positives(anchors, candidates, spec).withColumnRenamed(
        "anchor_id", "vec_id"
    )
    positives_by_anchor = positives.groupBy("vec_id").agg(positives_agg)
    queries = checkpoint(anchors.join(positives_by_anchor.hint("merge"), "vec_id"))
    search_block = partial(_find_negatives_in_block, spec)
    block_top_k = cross_join_blocks(
        queries,
        candidates,
        search_block,
        _build_long_schema(_TRIPLET_COLUMNS),
        spec.block_components,
    )
    order_by = [desc("negative_score"), "negative_id"]
    return get_top_k(
        block_top_k, ["anchor_id", "positive_id"], order_by, spec.negatives, "rank"
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def find_top_positives(
    anchors: DataFrame, vectors: DataFrame, spec: MiningSpec = MiningSpec()
) -> DataFrame:
    """Return each anchor's top same-label vectors, excluding itself, with score and ``rank``."""
    search_block = partial(_find_positives_in_block, spec)
    block_top_k = cross_join_blocks(
        anchors,
        vectors,
        search_block,
        _build_long_schema(_PAIR_COLUMNS),
        spec.block_components,
    )
    order_by = [desc("positive_score"), "positive_id"]
    return get_top_k(block_top_k, ["anchor_id"], order_by, spec.positives, "rank")


class _CandidateBlock:
    """A block of candidates, sorted by label so that each label is a contiguous column range."""

    def __init__(self, block: pa.Table, spec: MiningSpec) -> None:
        block, self._spec = block.sort_by("label"), spec
        self.ids = block["vec_id"].to_numpy()
        self.labels = block["label"].to_numpy()
        self._columns = to_matrix(
            block["vector"], get_max_dimension(block["vector"])
        ).T.copy()

    def tiles(
        self, anchors: pa.Array, start: int, stop: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield candidate slices from ``start`` to ``stop``, each with the anchors' score matrix."""
        dim = min(len(self._columns), get_max_dimension(anchors))
        step = self._spec.tile_candidates
        anchor_matrix = to_matrix(anchors, dim)
        for offset in range(start, stop, step):
            col_slice = slice(offset, min(offset + step, stop))
            yield col_slice, multiply(
                anchor_matrix, self._columns[:dim, col_slice], self._spec.leaf
            )


def _find_positives_in_block(
    spec: MiningSpec, anchors: pa.Table, block: pa.Table
) -> pa.Table:
    candidates = _CandidateBlock(block, spec)
    results = [np.empty((len(_PAIR_COLUMNS), 0), np.int64)]
    for tile in filter(len, anchors.sort_by("label").to_batches(spec.tile_anchors)):
        ids = tile["vec_id"].to_numpy()
        labels = tile["label"].to_numpy()
        start = np.searchsorted(candidates.labels, labels[0], "left")
        stop = np.searchsorted(candidates.labels, labels[-1], "right")
        heaps = TopKHeaps(len(tile), spec.positives)
        for col_slice, scores in candidates.tiles(tile["vector"], start, stop):
            eligible = (labels[:, None] == candidates.labels[col_slice]) & (
                ids[:, None] != candidates.ids[col_slice]
            )
            heaps.offer(scores, eligible, candidates.ids[col_slice])
        anchor_indices, *positives = heaps.entries()
        results.append([ids[anchor_indices], *positives])
    return pa.table(list(np.hstack(results)), names=_PAIR_COLUMNS)


def _find_negatives_in_block(
    spec: MiningSpec, anchors: pa.Table, block: pa.Table
) -> pa.Table:
    candidates = _CandidateBlock(block, spec)
    results = [np.empty((len(_TRIPLET_COLUMNS), 0), np.int64)]
    for tile in filter(len, anchors.to_batches(spec.tile_anchors)):
        anchor_indices = np.repeat(
            np.arange(len(tile)), tile["positives"].value_lengths()
        )
        positives = [
            field.to_numpy() for field in tile["positives"].flatten().flatten()
        ]
        pairs = np.stack([tile["vec_id"].to_numpy()[anchor_indices], *positives])
        labels = tile["label"].to_numpy()[anchor_indices, None]
        min_score, max_score = _compute_score_bounds(pairs[2], spec)
        heaps = TopKHeaps(len(anchor_indices), spec.negatives)
        for col_slice, anchor_scores in candidates.tiles(tile["vector"], 0, len(block)):
            scores = anchor_scores[anchor_indices]
            eligible = (
                (labels != candidates.labels[col_slice])
                & (min_score <= scores)
                & (scores <= max_score)
            )
            heaps.offer(scores, eligible, candidates.ids[col_slice])
        pair_indices, *negatives = heaps.entries()
        results.append([*pairs[:, pair_indices], *negatives])
    return pa.table(list(np.hstack(results)), names=_TRIPLET_COLUMNS)


def _compute_score_bounds(positive_scores: np.ndarray, spec: MiningSpec) -> np.ndarray:
    """Return inclusive integer score bounds for negatives, using Python ints to avoid overflow."""
    exact_scores = positive_scores.astype(object)[:, None]
    bounds = np.stack(
        [
            -(-exact_scores * spec.min_percent // 100),
            exact_scores * spec.max_percent // 100,
        ]
    )
    return bounds.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _build_long_schema(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in column_names)
