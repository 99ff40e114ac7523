"""Token alignment between two tokenizers, for transferring labels or logits between them.

Token boundaries shared by both tokenizers split a text into groups. A link is a pair of tokens,
one from A and one from B, whose byte spans overlap. Corpus-wide link counts give the best matching
A ID for each B ID. Texts are aligned within their partitions; only counts and rare links are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from panelcast.llm.shared_cuts import find_shared_boundaries
from panelcast.llm.tokenizer_pair import TokenizerPair, Tokens
from panelcast.llm.words import (
    chunks,
    concat_runs,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sum_runs,
    slice_by_bytes,
    count_values,
)
from panelcast.operators.lookups import get_unused_column_name
from panelcast.sources.scratch import checkpoint

MAX_COMMON_LINKS = 2_000_000

_CHUNK_BYTES = 1 << 20
_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups string, cuts array<int>, "
    "a_ids binary, b_ids binary"
)
_LINK_STATS_SCHEMA = "n_links long, n_best long, count_sum long, rare array<long>"

# Separators that can follow a token ID in the serialized ``groups`` string.
_SEPARATORS = (",", "|", ";", "")
_LAST_OF_A = 1
_LAST_OF_GROUP = 2
_LAST_OF_TEXT = 3


def align_documents(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return ``doc_id``, both encodings of the text, and their aligned groups for each input row.

    ``groups`` serializes the token IDs of all ``n_groups`` groups, e.g. 'a1,a2|b1;a3|b2,b3'.
    ``cuts`` holds each group's end byte offset in the text prefixed with a space. ``a_ids`` and
    ``b_ids`` hold the ``n_a`` and ``n_b`` token IDs in ``Vocabulary.pack`` format.

    Text that is null, empty or invalid UTF-8, or that does not round-trip through both tokenizers,
    has no tokens and empty ``groups``. Texts are never truncated, and special tokens are treated as
    plain text. Duplicate rows and rows with null IDs are aligned normally, other columns are
    ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size()
    texts = docs.select(
        col("doc_id").cast("long"), try_validate_utf8("text").alias("text")
    )
    return texts.mapInArrow(partial(_align_batches, pair), _ALIGNMENT_SCHEMA)


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Explode ``align_documents`` output to one row per group: index, byte span and ID arrays."""
    boundaries = col("cuts")
    id_lists = split("span.listed", r"\|")

    def build_span(ids: Column, index: Column) -> Column:
        start = coalesce(get(boundaries, index - 1), lit(0))
        return struct(
            ids.alias("listed"), start.alias("start"), boundaries[index].alias("stop")
        )

    spans = when(col("n_groups") > 0, transform(split("groups", ";"), build_span))
    return aligned.select("doc_id", posexplode(spans).alias("group", "span")).select(
        "doc_id",
        "group",
        "span.start",
        "span.stop",
        split(id_lists[0], ",").cast("array<int>").alias("a_ids"),
        split(id_lists[1], ",").cast("array<int>").alias("b_ids"),
    )


def count_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return the total ``count`` and an ``is_best`` flag for each linked ``(a_id, b_id)`` pair.

    ``is_best`` marks the pairs with the highest count for their ``b_id``, including ties. Each
    ``b_id`` has at most one row per entry in A's vocabulary, regardless of corpus size.
    """
    limit_arrow_batch_size()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_values(
            pa.array(links)
            for batch in batches
            for links, _ in _extract_links(pair, batch)
        )

    counts = aligned.select("a_ids", "b_ids").mapInArrow(
        count_partition, "value long, count long"
    )
    a_id = shiftright("value", 32)
    b_id = col("value") % (1 << 32)
    pairs = counts.groupBy(
        a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id")
    )
    is_best = col("count") == expr("max(count) OVER (PARTITION BY b_id)")
    return pairs.agg(F.sum("count").alias("count")).withColumn("is_best", is_best)


def with_link_statistics(
    aligned: DataFrame,
    counts: DataFrame,
    pair: TokenizerPair,
    max_common: int = MAX_COMMON_LINKS,
) -> DataFrame:
    """Replace ``a_ids`` and ``b_ids`` with link statistics for each aligned row.

    ``n_links`` counts the row's links, ``n_best`` counts those flagged ``is_best`` in ``counts``,
    and ``count_sum`` sums their pair counts over all of the row's links. Pairs missing from
    ``counts`` contribute nothing to the last two. Other columns are passed through.

    Pairs that account for more than ``1 / max_common`` of all links are sent to every task; there
    are always fewer than ``max_common`` of them. The remaining pairs are joined, and none is
    frequent enough to cause skew.
    """
    limit_arrow_batch_size()
    link_key = shiftleft(col("a_id").cast("long"), 32) + col("b_id")
    counts = checkpoint(counts.select(link_key.alias("link"), "count", "is_best"))
    is_common = (
        col("count") > (counts.agg(F.sum("count")).first()[0] or 0) // max_common
    )
    sums_col, id_col, rare_col = (
        get_unused_column_name(aligned, stem) for stem in ("sums", "row", "tail")
    )
    passthrough_schema = aligned.drop("a_ids", "b_ids").schema
    common_stats = aligned.mapInArrow(
        partial(_sum_common_links, pair, counts.filter(is_common).toArrow(), sums_col),
        StructType(list(passthrough_schema)).add(
            sums_col, StructType.fromDDL(_LINK_STATS_SCHEMA)
        ),
    )
    common_stats = checkpoint(
        common_stats.withColumn(id_col, monotonically_increasing_id())
    )
    rare_agg = struct(
        count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    rare_stats = (
        common_stats.select(id_col, explode(f"{sums_col}.rare").alias("link"))
        .join(counts.filter(~is_common).hint("merge"), "link")
        .groupBy(id_col)
        .agg(rare_agg.alias(rare_col))
    )
    totals = {"n_links": col(sums_col)["n_links"]} | {
        name: col(sums_col)[name] + coalesce(col(rare_col)[name], lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        common_stats.join(rare_stats.hint("merge"), id_col, "left")
        .withColumns(totals)
        .drop(sums_col, id_col, rare_col)
    )


def _align_batches(
    pair: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = pair.encoder()
    token_ids = range(max(len(pair.a), len(pair.b)))
    id_strings = pa.array(
        [f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS]
    )
    for batch in batches:
        row_offset = 0
        for texts in chunks(batch["text"], _CHUNK_BYTES):
            a, b = encode(texts)
            a_ends = lengths_to_offsets(pair.a.sizes(a))
            b_ends = lengths_to_offsets(pair.b.sizes(b))
            a_bounds = find_shared_boundaries(
                a_ends, b_ends, lengths_to_offsets(a.counts)
            )
            offsets = a_ends[a_bounds]
            doc_starts = np.searchsorted(a_bounds, lengths_to_offsets(a.counts))
            group_ends = offsets[1:] - np.repeat(
                offsets[doc_starts[:-1]], np.diff(doc_starts)
            )
            entries = _interleave_group_ids(
                a, b, a_bounds, np.searchsorted(b_ends, offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "n_a": a.counts,
                    "n_b": b.counts,
                    "n_groups": np.diff(doc_starts),
                    "groups": concat_runs(
                        id_strings.take(entries), a.counts + b.counts
                    ),
                    "cuts": pa.ListArray.from_arrays(
                        doc_starts, group_ends.astype(np.int32)
                    ),
                    "a_ids": pair.a.pack(a),
                    "b_ids": pair.b.pack(b),
                }
            )
            row_offset += len(texts)


def _interleave_group_ids(
    a: Tokens, b: Tokens, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> np.ndarray:
    """Return each group's A IDs followed by its B IDs, each encoded with its separator index."""
    run_lengths = np.stack([np.diff(a_bounds), np.diff(b_bounds)], axis=1).ravel()
    is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    entries = np.empty(len(is_a), np.int32)
    entries[np.flatnonzero(is_a)], entries[np.flatnonzero(~is_a)] = a.ids, b.ids
    separators = np.zeros_like(entries)
    separators[a_bounds[1:] + b_bounds[:-1] - 1] = _LAST_OF_A
    separators[a_bounds[1:] + b_bounds[1:] - 1] = _LAST_OF_GROUP
    separators[np.cumsum(a.counts + b.counts)[a.counts > 0] - 1] = _LAST_OF_TEXT
    return entries * len(_SEPARATORS) + separators


def _extract_links(
    pair: TokenizerPair, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield links, packed as ``a_id << 32 | b_id``, and per-row link counts for each chunk of rows.

    The union of both encodings' token boundaries splits the bytes into segments, one per link.
    """
    for rows in slice_by_bytes(batch["a_ids"], _CHUNK_BYTES):
        a = pair.a.unpack(batch["a_ids"][rows])
        b = pair.b.unpack(batch["b_ids"][rows])
        a_ends = lengths_to_offsets(pair.a.sizes(a))
        b_ends = lengths_to_offsets(pair.b.sizes(b))
        is_token_start = np.zeros((2, a_ends[-1]), bool)
        is_token_start[0, a_ends[:-1]] = is_token_start[1, b_ends[:-1]] = True
        segment_starts = np.flatnonzero(is_token_start[0] | is_token_start[1])
        a_indices, b_indices = (
            is_token_start.take(segment_starts, axis=1).cumsum(axis=1) - 1
        )
        links = a.ids.take(a_indices).astype(np.int64) << 32 | b.ids.take(b_indices)
        yield links, np.diff(
            np.searchsorted(segment_starts, a_ends[lengths_to_offsets(a.counts)])
        )


def _sum_common_links(
    pair: TokenizerPair, common: pa.Table, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the token ID columns with a struct of each row's common-link sums and rare links."""
    common_keys = common["link"].combine_chunks()
    counts, is_best = (
        np.append(common[column].to_numpy(), 0) for column in ("count", "is_best")
    )

    def compute_stats(links: np.ndarray, lengths: np.ndarray) -> pa.Array:
        indices = pc.index_in(links, common_keys).fill_null(len(common_keys)).to_numpy()
        is_rare = indices == len(common_keys)
        rare_offsets = lengths_to_offsets(sum_runs(is_rare, lengths, np.int64))
        fields = {
            "n_links": lengths,
            "n_best": sum_runs(is_best.take(indices), lengths, np.int64),
            "count_sum": sum_runs(counts.take(indices), lengths, np.int64),
            "rare": pa.ListArray.from_arrays(rare_offsets, links[is_rare]),
        }
        return pa.record_batch(fields).to_struct_array()

    for batch in batches:
        stats = [compute_stats(*chunk) for chunk in _extract_links(pair, batch)]
        yield batch.drop_columns(["a_ids", "b_ids"]).append_column(
            name, pa.concat_arrays(stats)
        )
