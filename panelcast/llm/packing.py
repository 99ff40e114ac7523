"""Pack tokenized documents into training sequences of several context sizes."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from panelcast.llm.tokenizing import Encoder, read_tokenizer
from panelcast.llm.words import chunks, limit_arrow_batch_size, lengths_to_offsets

_PIECE_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_group",
)
_SCHEMA = (
    "".join(f"{name} long, " for name in ("doc_id", "doc_row", *_PIECE_COLUMNS))
    + "ids binary"
)

# Number of low bits reserved for the per-task counter in row, sequence and step group ids.
_NUMBER_BITS = 33
_BLOCK_DOCUMENTS = 50_000
_TOKENS_PER_BATCH = 1 << 20
# Skip up to this many pieces of documents already in a window before accepting a duplicate.
_COPIES_PASSED = 32


@dataclass(frozen=True)
class PackingSpec:
    """Packing configuration: context sizes, end-of-document token id and tokens per training step.

    A gap of up to ``max_gap`` tokens is left as padding rather than filled by splitting a document.
    Documents are packed in blocks of about ``block_tokens``, which bounds a task's memory.
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    end_id: int = 1
    step_tokens: int = 32_768
    max_gap: int = 0
    block_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"tiers must be positive and ascending, not {self.tiers}")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("a step must hold a sequence of the longest tier")


class Piece(NamedTuple):
    """A span of a document's tokens; ``document`` is the document's index within its block."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """A packed sequence, with its context size and ordered pieces."""

    tier: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The attention cost, computed as the sum of squared piece lengths."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    spec: PackingSpec = PackingSpec(),
    tokenizer_path: str | os.PathLike | None = None,
) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with each token in exactly one piece.

    A row has ``doc_id``, the piece's ``start`` and ``length`` within its document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence, the sequence's ``tier`` and ``step_group``,
    and its token ``ids`` as little-endian 32-bit integers. ``doc_row`` distinguishes duplicates.

    No shuffle is needed: each task tokenizes and packs its own documents, block by block. Only a
    block's last sequence and a task's last step of each tier can be underfilled. Partitioning
    therefore determines which documents are packed together; repartition first to mix them.
    Sequence and step ids are unique but not consecutive.

    A null or empty text is a single end token, and a long text spans several sequences. Rows with
    duplicate or null ids are all packed, in separate sequences while other documents are available.
    Length ties favour the later row. Other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size()
    pack = partial(_pack_partition, spec, Encoder(read_tokenizer(tokenizer_path)))
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(pack, _SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``lengths`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    keys = ["sequence_id", "tier", "step_group"]
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    grouped = pieces.groupBy(*keys).agg(parts)
    return grouped.select(
        *keys, col("parts.length").alias("lengths"), token_ids.alias("ids")
    )


def plan_windows(
    lengths: Sequence[int], spec: PackingSpec, doc_ids: Sequence[Hashable] | None = None
) -> list[Window]:
    """Bin-pack documents of the given lengths into windows, longest tier first.

    A document first fills whole windows of the longest tier, and its remainder is queued in the
    shortest tier that fits it. A window takes the longest pieces that fit, from its own tier and
    then from shorter ones. Only when no piece fits is the shortest one split to fill the gap.

    Duplicates, identified by equal ``doc_ids``, have equal lengths and would end up adjacent in one
    window, where a model could copy the second from the first. Other documents are tried first.
    """
    max_tier, windows, doc_ids = spec.tiers[-1], [], doc_ids or range(len(lengths))
    queues: list[list[Piece]] = [[] for _ in spec.tiers]

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(spec.tiers, piece.length)], piece)

    def iter_candidates(capacity: int) -> Iterator[tuple[list[Piece], int]]:
        for queue in reversed(queues):
            for i in reversed(range(bisect_left(queue, (capacity + 1,)))):
                yield queue, i
        if capacity > spec.max_gap:
            for queue in queues:
                for i in range(bisect_left(queue, (capacity + 1,)), len(queue)):
                    yield queue, i

    def pop_best_fit(capacity: int, seen_ids: set[Hashable]) -> Piece | None:
        candidates = islice(iter_candidates(capacity), _COPIES_PASSED)
        unseen = (
            (queue, i)
            for queue, i in candidates
            if doc_ids[queue[i].document] not in seen_ids
        )
        queue, i = next(chain(unseen, iter_candidates(capacity)), (None, 0))
        if queue is None:
            return None
        length, doc_idx, start = queue.pop(i)
        if length > capacity:
            enqueue(Piece(length - capacity, doc_idx, start + capacity))
        return Piece(min(length, capacity), doc_idx, start)

    for doc_idx, length in enumerate(lengths):
        tail_start = length - length % max_tier
        windows += [
            Window(max_tier, [Piece(max_tier, doc_idx, start)])
            for start in range(0, tail_start, max_tier)
        ]
        if tail_start < length:
            enqueue(Piece(length - tail_start, doc_idx, tail_start))
    for tier, queue in zip(reversed(spec.tiers), reversed(queues)):
        while queue:
            pieces, seen_ids, capacity = [], set(), tier
            while capacity and (piece := pop_best_fit(capacity, seen_ids)):
                pieces.append(piece)
                seen_ids.add(doc_ids[piece.document])
                capacity -= piece.length
            windows.append(Window(tier, pieces))
    return windows


def balance_steps(
    windows: Sequence[Window],
    step_tokens: int,
    prior_counts: Mapping[int, int] | None = None,
) -> list[list[Window]]:
    """Group windows of the same tier into steps of up to ``step_tokens`` with similar total cost.

    ``prior_counts`` is the number of windows already emitted per tier. A tier's first group only
    completes the partial step those left, and its last group may be partial too. Both get the
    windows closest to the mean cost, so that a step spanning any two blocks stays balanced.
    """
    by_tier, steps = defaultdict(list), []
    for window in windows:
        by_tier[window.tier].append(window)
    for tier, tier_windows in by_tier.items():
        group_size = step_tokens // tier
        costs = np.array([window.cost for window in tier_windows])
        n_to_fill = min(
            -(prior_counts or {}).get(tier, 0) % group_size, len(tier_windows)
        )
        splits = [n_to_fill, n_to_fill + (len(tier_windows) - n_to_fill) % group_size]
        first, last, rest = np.split(
            np.abs(costs - costs.mean()).argsort(kind="stable"), splits
        )
        groups = [first, *rest[_partition_by_cost(costs[rest], group_size)], last]
        steps += [[tier_windows[i] for i in group] for group in groups if len(group)]
    return steps


def _partition_by_cost(costs: np.ndarray, group_size: int) -> np.ndarray:
    """Return rows of ``group_size`` indices, giving the highest costs to the least loaded rows."""
    rounds = np.argsort(-costs, kind="stable").reshape(
        group_size, len(costs) // group_size
    )
    groups = np.empty_like(rounds.T)
    loads = np.zeros(rounds.shape[1], np.int64)
    for round_idx, indices in enumerate(rounds):
        groups[loads.argsort(kind="stable"), round_idx] = indices
        loads += costs[groups[:, round_idx]]
    return groups


def _pack_partition(
    spec: PackingSpec, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_row_id = sequence_id = next_step_id = (
        TaskContext.get().partitionId() << _NUMBER_BITS
    )
    window_counts, open_steps = Counter(), {}
    for doc_ids, token_ids, lengths in _blocks(spec, encoder, batches):
        rows = []
        windows = plan_windows(lengths.tolist(), spec, doc_ids.to_pylist())
        for tier, pieces in chain.from_iterable(
            balance_steps(windows, spec.step_tokens, window_counts)
        ):
            if window_counts[tier] % (spec.step_tokens // tier) == 0:
                open_steps[tier], next_step_id = next_step_id, next_step_id + 1
            offset, step_id = 0, open_steps[tier]
            for length, doc_idx, start in pieces:
                rows.append(
                    (
                        doc_idx,
                        start,
                        length,
                        lengths[doc_idx],
                        sequence_id,
                        offset,
                        tier,
                        step_id,
                    )
                )
                offset += length
            sequence_id += 1
            window_counts[tier] += 1
        doc_offsets = lengths_to_offsets(lengths)
        for chunk in np.array_split(
            np.array(rows, np.int64), len(token_ids) // _TOKENS_PER_BATCH + 1
        ):
            doc_indices = chunk[:, 0]
            piece_cols = dict(zip(_PIECE_COLUMNS, chunk.T[1:]))
            spans = zip(
                doc_offsets[doc_indices] + piece_cols["start"], piece_cols["length"]
            )
            token_bytes = pa.array(
                [token_ids[i : i + count].tobytes() for i, count in spans], pa.binary()
            )
            doc_cols = {
                "doc_id": doc_ids.take(doc_indices),
                "doc_row": first_row_id + doc_indices,
            }
            yield pa.record_batch({**doc_cols, **piece_cols, "ids": token_bytes})
        first_row_id += len(lengths)
        del token_ids


def _blocks(
    spec: PackingSpec, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield blocks of whole documents as (doc ids, token ids, lengths), including end tokens."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, lengths = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids, dtype="<u4"),
            np.concatenate(lengths),
        )

    for batch in batches:
        row_offset = 0
        for texts in chunks(batch["text"]):
            token_ids, lengths = encoder.encode(texts)
            terminated_ids = np.insert(token_ids, np.cumsum(lengths), spec.end_id)
            doc_ids = batch["doc_id"].take(
                np.arange(row_offset, row_offset + len(texts))
            )
            buffer.append((doc_ids, terminated_ids, lengths + 1))
            row_offset += len(texts)
            n_docs, n_tokens = (sum(len(chunk[i]) for chunk in buffer) for i in (0, 1))
            if n_tokens >= spec.block_tokens or n_docs >= _BLOCK_DOCUMENTS:
                yield flush()
    if buffer:
        yield flush()
