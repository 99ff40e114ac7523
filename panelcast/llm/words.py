"""Word tokenization on ASCII whitespace, for both Spark expressions and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use tens of bytes per byte of text, so process batches in chunks of this size.
CHUNK_BYTES = 2 << 20

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_MAX_PENDING_COUNTS = 500_000


def extract_words(text: Column) -> Column:
    """Split text into an array of words; null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text; null gives 0."""
    return size(extract_words(text)).cast("long")


def limit_arrow_batch_size() -> None:
    """Set a small Arrow batch size on the active session, unless one is already configured.

    Executors hold several copies of each batch in off-heap memory.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, str(_BATCH_BYTES))


def slice_by_bytes(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of a string or binary array, each about ``max_bytes``."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the texts in each ``slice_by_bytes`` slice, replacing nulls with empty strings."""
    for row_slice in slice_by_bytes(texts, max_bytes):
        yield texts[row_slice].fill_null("").cast(pa.string())
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def count_values(arrays: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield partially aggregated ``value`` and ``count`` rows, flushing to bound memory use."""
    pending: list[pa.Table] = []

    def merge_counts() -> pa.Table:
        grouped = pa.concat_tables(pending).group_by("value", use_threads=False)
        sums = grouped.aggregate([("count", "sum")])
        return pa.table({"value": sums["value"], "count": sums["count_sum"]})

    for values in arrays:
        pending.append(
            pa.table(pc.value_counts(values).flatten(), names=["value", "count"])
        )
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            pending = [merge_counts()]
            if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts().to_batches()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and the string offsets into it."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def index_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its group. ``group_ids`` must be ascending."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def concat_runs(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate each consecutive run of string or binary values without copying the data."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        values.offset + lengths_to_offsets(lengths)
    ]
    return pa.Array.from_buffers(
        values.type, len(lengths), [None, pa.py_buffer(bounds), data]
    )


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive run of numbers into one binary value without copying the data."""
    bounds = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def sum_runs(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each consecutive run of rows; empty runs sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    if non_empty.any():
        starts = lengths_to_offsets(lengths)[:-1][non_empty]
        sums[non_empty] = np.add.reduceat(values, starts, axis=0, dtype=dtype)
    return sums
