"""SimHash near-duplicate detection, using per-segment popcounts to generate candidate pairs.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. With the axes split into g groups, points within
distance d differ in at most d groups, so they share a cell in at least one grid built from g - d
groups. Comparing only within cells therefore produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from panelcast.llm.components import LINK_SCHEMA, LocalForest, connected_components
from panelcast.llm.selection import filter_by_keys, row_key
from panelcast.llm.words import chunks, limit_arrow_batch_size
from panelcast.operators.lookups import Lookup
from panelcast.sources.scratch import checkpoint

FINGERPRINT_BITS = 64

# Approximate cost of shuffling one row, measured in pairwise comparisons.
_PAIRS_PER_ROW = 30


@dataclass(frozen=True)
class SimHashSpec:
    """Configuration for SimHash near-duplicate detection.

    Fingerprints are built from shingles of ``shingle`` words and match when their Hamming distance
    is at most ``max_distance``. ``segment_bits`` and ``tile_rows`` (the tile size used to split
    skewed cells) affect only performance.
    """

    shingle: int = 3
    max_distance: int = 3
    seed: int = 42
    segment_bits: int = 2
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        if (
            self.shingle < 1
            or self.tile_rows < 1
            or self.segment_bits not in (2, 4, 8, 16)
        ):
            raise ValueError(
                f"{self} needs positive sizes and segments of 2, 4, 8 or 16 bits"
            )
        if not 0 <= self.max_distance <= FINGERPRINT_BITS // self.segment_bits - 2:
            raise ValueError("max_distance must leave at least two segments")


def cluster_by_simhash(docs: DataFrame, spec: SimHashSpec = SimHashSpec()) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    ``component_id`` is the minimum id in the document's connected component. Texts are read once.
    Fingerprints are deduplicated before the search, and tasks emit only the links needed to
    preserve connectivity, so a large group of duplicates is never expanded into all pairs.

    Texts are never truncated. Null texts and texts without words have fingerprint 0 and are matched
    normally. Repeated rows count as duplicates. Rows with null ids are matched normally, but null
    is never chosen as the minimum id. Other columns are ignored. Empty input gives empty output.
    """
    with_roots = _with_roots(docs, col("doc_id"), "doc_id", spec)
    clusters = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    clustered = Lookup.of(clusters.filter(col("size") > 1)).attach(
        with_roots, ["root"], ["doc_id"]
    )
    return clustered.select(
        "doc_id",
        lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        coalesce("first", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_by_simhash`` cluster, with all columns.

    Different texts that share an id, or have null ids, are separate documents. Ties within a
    cluster are broken by text hash and then by the other columns, independently of row order.
    """
    key = row_key("text")
    with_roots = _with_roots(docs, key, "key", spec)
    clusters = with_roots.groupBy("root").agg(
        F.min("key").alias("first"), count("*").alias("size")
    )
    duplicates = (
        Lookup.of(clusters.filter("size > 1"))
        .attach(with_roots, ["root"], ["key"])
        .filter("size > 1")
    )
    key_counts = duplicates.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(key_counts.filter(~col("stays") | (col("count") > 1)))
    unique_docs = filter_by_keys(docs, key, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    row = struct(*(docs[f"`{name}`"] for name in docs.columns))
    tied_groups = filter_by_keys(docs, key, tied_keys, "left_semi").groupBy(key)
    deduplicated = tied_groups.agg(min_by(row, xxhash64(to_json(row))).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _with_roots(
    docs: DataFrame, key: Column, key_name: str, spec: SimHashSpec
) -> DataFrame:
    """Return each row's key as ``key_name``, fingerprint as ``node`` and component ``root``."""
    node = fingerprint(col("text"), spec).alias("node")
    fingerprints = checkpoint(docs.select(key.alias(key_name), node))
    roots = connected_components(
        find_near_duplicate_links(
            checkpoint(fingerprints.select("node").distinct()), spec
        )
    )
    return roots.attach(fingerprints, ["node"], [key_name]).withColumn(
        "root", coalesce("root", "node")
    )


def fingerprint(text: Column, spec: SimHashSpec = SimHashSpec()) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter
    than the shingle size is treated as a single shingle.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(spec.shingle, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(spec.seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = (chunk.cast(pa.binary()).to_pylist() for chunk in chunks(texts))
        packed = b"".join(hash_text(content) for batch in batches for content in batch)
        return pa.array(np.frombuffer(packed, np.int64))

    limit_arrow_batch_size()
    return simhash(text)


def find_near_duplicate_links(fingerprints: DataFrame, spec: SimHashSpec) -> DataFrame:
    """Return links that yield the same connected components as all near-duplicate pairs would.

    ``node`` must hold distinct fingerprints. To handle skew, oversized cells are hashed into tiles,
    and each pair of tiles is compared as a separate group.
    """
    num_groups = _choose_axis_group_count(fingerprints.count(), spec)
    with_cells = fingerprints.select(
        "node", explode(_assign_grid_cells(col("node"), num_groups, spec)).alias("cell")
    )
    tile_counts = with_cells.groupBy("cell").agg(
        ceil(count("*") / spec.tile_rows).alias("tiles")
    )
    with_cells = Lookup.of(tile_counts.filter(col("tiles") > 1)).attach(
        with_cells, ["cell"], ["node"]
    )
    num_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("node"), num_tiles).alias("tile")
    other_tile = explode(sequence(lit(0), num_tiles - 1)).alias("partner")
    replicated = with_cells.select(
        "node", "cell", num_tiles.alias("tiles"), tile, other_tile
    )
    replicated = replicated.filter(
        (col("tiles") == 1) | (col("tile") != col("partner"))
    )
    group_key = xxhash64("cell", least("tile", "partner"), greatest("tile", "partner"))
    return (
        replicated.select(group_key.alias("group"), "node")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_search_groups, spec), LINK_SCHEMA)
    )


def _choose_axis_group_count(num_fingerprints: int, spec: SimHashSpec) -> int:
    """Choose the number of axis groups that minimizes the estimated cost.

    More groups mean more grids but fewer rows per cell. Each grid spans at least two groups, since
    a single group has too few cells to prevent quadratic growth in pairs. The default settings give
    10 grids for up to about ten million fingerprints, and 84 for fifty billion.
    """
    width = spec.segment_bits
    num_axes = FINGERPRINT_BITS // spec.segment_bits
    collision_prob = comb(2 * width, width) / 4**width

    def estimate_cost(num_groups: int) -> float:
        rows_per_cell = num_fingerprints * collision_prob ** (
            num_axes * (1 - spec.max_distance / num_groups)
        )
        return comb(num_groups, spec.max_distance) * (
            _PAIRS_PER_ROW + rows_per_cell / 2
        )

    return min(range(spec.max_distance + 2, num_axes + 1), key=estimate_cost)


def _assign_grid_cells(
    fingerprint_col: Column, num_groups: int, spec: SimHashSpec
) -> Column:
    """Return an array containing the fingerprint's cell id in each grid."""
    popcounts = [
        bit_count(
            shiftrightunsigned(fingerprint_col, shift).bitwiseAND(
                (1 << spec.segment_bits) - 1
            )
        )
        for shift in range(0, FINGERPRINT_BITS, spec.segment_bits)
    ]
    group_hashes = [
        xxhash64(lit(group), *popcounts[group::num_groups])
        for group in range(num_groups)
    ]
    grids = combinations(group_hashes, num_groups - spec.max_distance)
    return array(*(xxhash64(*grid) for grid in grids))


def _search_groups(
    spec: SimHashSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find links in sorted batches, buffering the last group of each as it may span batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, np.stack([batch["group"].to_numpy(), batch["node"].to_numpy()])]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _range_join(*complete, spec)
    yield _range_join(*pending, spec)


def _range_join(
    group_ids: np.ndarray, fingerprints: np.ndarray, spec: SimHashSpec
) -> pa.RecordBatch:
    """Link near-duplicates within each group using a range join on total popcount.

    The popcounts of matching fingerprints differ by at most ``max_distance``.
    """
    popcounts = np.bitwise_count(fingerprints.astype(np.uint64))
    order = np.lexsort((popcounts, group_ids))
    group_ids = group_ids[order]
    popcounts = popcounts[order].astype(np.int8)
    fingerprints = fingerprints[order]
    bits = fingerprints.astype(np.uint64)
    shifts = np.arange(0, FINGERPRINT_BITS, spec.segment_bits, dtype=np.uint64)
    segments = (bits[:, None] >> shifts) & np.uint64((1 << spec.segment_bits) - 1)
    points = np.bitwise_count(segments).astype(np.int8)

    forest = LocalForest(fingerprints)
    left = np.arange(len(fingerprints))
    step = 1
    while (left := left[left + step < len(fingerprints)]).size:
        right = left + step
        in_range = popcounts[right] - popcounts[left] <= spec.max_distance
        left = left[(group_ids[left] == group_ids[right]) & in_range]
        matches = left[
            np.abs(points[left] - points[left + step]).sum(axis=1) <= spec.max_distance
        ]
        matches = matches[
            np.bitwise_count(bits[matches] ^ bits[matches + step]) <= spec.max_distance
        ]
        forest.link(matches, matches + step)
        step += 1
    return forest.links()
