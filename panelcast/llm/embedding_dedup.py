"""Near-duplicate detection for embeddings using random-projection LSH and a sorted sliding window.

Each pass hashes a vector to the sign bits of its random projections and sorts by that key. Similar
vectors share a long key prefix in some pass and then fall within one window. Candidate pairs in a
window are verified by cosine similarity, and the verified pairs of all passes are unioned.

A cell is an LSH bucket: the vectors of a label that share a fixed-length key prefix. Collision
probability depends only on a pair's angle, so the miss rate holds for any data provided that every
pair in a cell is checked. Cells larger than the window therefore get an all-pairs comparison. Cells
larger than a tile would recur in every pass, so their vectors form the label's dense set, which is
compared once, exactly. A large dense set is first partitioned into regions to avoid comparing
distant clusters.

The passes shuffle int8-quantized vectors along with their angular quantization error. That is
enough to decide nearly every pair conclusively. The rest are verified at full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import acos, ceil, cos, expm1, floor, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from panelcast.llm.components import LINK_SCHEMA, LocalForest, connected_components
from panelcast.llm.selection import hash_sample
from panelcast.operators.lookups import Lookup
from panelcast.sources.scratch import checkpoint

_KEY_BITS = 62
_SORT_COLUMNS = ("sweep", "width", "label", "key", "node")
_ROW_SCHEMA = (
    "sweep int, width int, label string, key long, node long, code binary, slack double"
)
_CELL_COLUMNS = ("sweep", "width", "label", "cell")
_SWEEP_SCHEMA = f"{LINK_SCHEMA}, certain boolean, seam int, edge struct<{_ROW_SCHEMA}>"
_BLOCK_ROWS = 128
_MIN_WINDOWS_PER_TASK = 32
# Estimated cost of processing one vector in one pass, measured in exact comparisons.
_PASS_COST = 1024
# Tiles per dense-set shard, and the vector dimension above which shards shrink proportionally.
_SHARE_TILES, _SHARE_WIDTH = 64, 64
# Vectors sampled from a dense set as candidate region centers. Affects performance only.
_PIVOTS = 512
# Tiles per block when shuffling a component's members to count their links.
_COUNTED_TILES = 8


@dataclass(frozen=True)
class ProjectionSpec:
    """LSH settings for linking vectors whose cosine similarity is at least ``threshold``.

    Each pass compares a vector with the next ``window`` vectors. The pass count grows with the
    largest label, so that a pair exactly at the threshold is missed with probability at most
    ``miss_rate``; closer pairs are missed far less often. Set ``passes`` to fix the count: the miss
    rate still holds, since fewer passes use larger cells.

    A large label with a narrow angular spread gets more passes when that is cheaper than comparing
    it as a dense set. The spread is estimated from up to ``spread_pairs`` hash-sampled pairs; a bad
    estimate affects runtime only. Dense-set comparison is quadratic in the size of a tight cluster.

    ``passes_at_once`` and ``tile_rows`` bound shuffle and task size, and affect performance only.
    """

    threshold: float = 0.93
    window: int = 128
    miss_rate: float = 0.001
    passes: int | None = None
    spread_pairs: int = 64
    passes_at_once: int = 16
    tile_rows: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.window >= 1):
            raise ValueError(
                f"{self} needs a threshold and miss rate within (0, 1), and a window"
            )
        if self.spread_pairs < 1:
            raise ValueError("spread_pairs must be at least 1")

    def passes_for(self, num_vectors: float) -> int:
        """Return the pass count for a label with ``num_vectors`` uniformly distributed vectors."""
        if self.passes or num_vectors <= self.window + 1:
            return self.passes or 1
        bits = min(ceil(log2(2 * num_vectors / self.window)), _KEY_BITS)
        return ceil(log(self.miss_rate) / log1p(-(self.same_bit**bits)))

    def cell_bits(self, passes: int) -> int:
        """Return the longest key prefix length that meets ``miss_rate`` for this many passes."""
        collision_prob = -expm1(log(self.miss_rate) / passes)
        return min(floor(log(collision_prob) / log(self.same_bit)), _KEY_BITS)

    @property
    def same_bit(self) -> float:
        """The per-bit collision probability of a pair exactly at the threshold."""
        return 1 - acos(self.threshold) / pi


def cluster_embeddings(
    vectors: DataFrame, spec: ProjectionSpec = ProjectionSpec()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Only vectors with the same label and dimension are compared. ``component_id`` is the smallest id
    in the connected component, and that vector is marked ``kept``. ``n_links`` is the exact number
    of direct links within the component, even for duplicate groups far larger than the window.

    Rows with a null id or label get no links, nor do vectors that are null, empty, zero or contain
    a null or non-finite element. Rows with the same id are deduplicated to their smallest valid
    vector and get the same result. Sort ties are broken by id. Other columns are ignored, and empty
    input gives empty output.
    """
    normalized = checkpoint(_normalize_vectors(vectors))
    num_vectors, num_passes = _plan_passes(normalized, spec)
    passes = range(num_passes)
    pass_groups = [
        passes[start : start + spec.passes_at_once]
        for start in passes[:: spec.passes_at_once]
    ]
    pairs = reduce(
        DataFrame.union,
        [
            _find_candidate_pairs(normalized, num_vectors, group, spec)
            for group in pass_groups
        ],
    )
    links = _verify_pairs(pairs, normalized, spec.threshold)
    dense_node_dfs = []
    for group in pass_groups:
        if (
            cells := _find_oversized_cells(
                normalized, group, spec.cell_bits(num_passes), spec
            )
        ) is not None:
            fits_in_tile = col("size") <= spec.tile_rows
            links = links.union(
                _find_cell_links(cells.filter(fits_in_tile), normalized, spec.threshold)
            )
            dense_node_dfs.append(cells.filter(~fits_in_tile).select("node"))
    roots = connected_components(links)
    if dense_node_dfs:
        roots = _merge_dense_components(
            roots, normalized, reduce(DataFrame.union, dense_node_dfs), spec
        )

    root_nodes = roots.table.select(col("root").alias("node"), "root").distinct()
    members = normalized.select("node", "unit").join(
        roots.table.union(root_nodes).hint("merge"), "node"
    )
    link_counts = _count_links(checkpoint(members), spec).withColumnRenamed(
        "node", "vec_id"
    )
    component_id = coalesce("root", "vec_id")
    return (
        Lookup.of(link_counts)
        .attach(vectors.select("vec_id"), ["vec_id"], ["vec_id"])
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid, L2-normalized vector per id. Max-abs scaling first prevents overflow."""
    values = col("embedding").cast("array<double>")
    is_finite = forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    max_abs = greatest(array_max(values), -array_min(values))
    valid_df = vectors.filter(is_finite & (max_abs > 0)).dropna(
        subset=["vec_id", "label"]
    )
    label = col("label").cast("string").alias("label")
    min_row = F.min(
        struct(label, _l2_normalize(_divide_vector(values, max_abs)).alias("unit"))
    ).alias("row")
    deduplicated = valid_df.groupBy(col("vec_id").cast("long").alias("node")).agg(
        min_row
    )
    return deduplicated.select("node", F.size("row.unit").alias("width"), "row.*")


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return zip_with(vector, array_repeat(divisor, F.size(vector)), try_divide)


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _l2_normalize(vector: Column) -> Column:
    return _divide_vector(vector, sqrt(_dot(vector, vector)))


def _plan_passes(normalized: DataFrame, spec: ProjectionSpec) -> tuple[int, int]:
    """Return the vector count and the maximum number of passes needed by any label.

    Two vectors differ in a bit with probability angle / pi. A label with a narrow angular spread
    therefore needs as many bits to reach window-sized cells as a much larger uniform one. Linked
    pairs are treated as uniform, since no number of bits separates duplicates. A label also gets no
    extra passes if they would cost more than an all-pairs comparison. Both cases produce oversized
    cells, which are compared exhaustively instead.
    """
    node_hash = xxhash64("node", lit(spec.seed))
    cosine = _dot(min_by("unit", node_hash), max_by("unit", node_hash)).alias("cosine")
    sample_groups = normalized.groupBy(
        "width", "label", pmod(node_hash, lit(spec.spread_pairs))
    )
    below_threshold = col("cosine") < spec.threshold
    mismatch_prob = when(
        below_threshold, F.acos(greatest("cosine", lit(-1.0))) / pi
    ).otherwise(0.5)
    label_stats = (
        sample_groups.agg(count("*").alias("size"), cosine)
        .groupBy("width", "label")
        .agg(
            F.sum("size").alias("size"),
            least(avg(mismatch_prob), lit(0.5)).alias("parted"),
        )
    )
    size = col("size")
    bits = least(
        F.log(2 * size / spec.window) / -F.log1p(-col("parted")), lit(_KEY_BITS)
    )
    passes = try_divide(lit(log(spec.miss_rate)), F.log1p(-F.pow(spec.same_bit, bits)))
    lsh_is_cheaper = (size > spec.window + 1) & (passes * _PASS_COST < size / 2)
    effective_size = when(lsh_is_cheaper, spec.window / 2 * F.pow(2.0, bits)).otherwise(
        size
    )
    num_vectors, max_size = (
        stat or 0
        for stat in label_stats.agg(F.sum(size), F.max(effective_size)).first()
    )
    return num_vectors, spec.passes_for(max_size)


def _find_candidate_pairs(
    normalized: DataFrame, num_vectors: int, passes: range, spec: ProjectionSpec
) -> DataFrame:
    """Return the candidate pairs of the given passes, with confirmed links flagged ``certain``.

    Range partitioning avoids skew even within a single label or duplicate group. Each task also
    emits its first and last window, and a second sweep finds the pairs that cross each partition
    boundary (``seam``).
    """
    max_partitions = int(
        normalized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        num_vectors * len(passes) // (_MIN_WINDOWS_PER_TASK * spec.window) + 1,
        max_partitions,
    )
    keyed = normalized.mapInArrow(
        partial(_compute_sort_keys, passes, spec), _ROW_SCHEMA
    )

    def sort_and_sweep(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            partial(_sweep_partition, spec), _SWEEP_SCHEMA
        )

    sweep_df = checkpoint(
        sort_and_sweep(keyed.repartitionByRange(num_partitions, *_SORT_COLUMNS))
    )
    is_pair = isnull("seam")
    boundary_df = sort_and_sweep(
        sweep_df.filter(~is_pair).repartition("seam").select("edge.*")
    )
    return (
        sweep_df.filter(is_pair)
        .union(checkpoint(boundary_df.filter(is_pair)))
        .drop("seam", "edge")
    )


def _find_oversized_cells(
    normalized: DataFrame, passes: range, prefix_bits: int, spec: ProjectionSpec
) -> DataFrame | None:
    """Return the nodes and ``size`` of cells larger than one window, or None if there are none."""
    keyed = normalized.mapInArrow(
        partial(_compute_sort_keys, passes, spec), _ROW_SCHEMA
    )
    keyed = keyed.withColumn("cell", shiftright("key", _KEY_BITS - prefix_bits))
    size = col("size")
    cell_sizes = keyed.groupBy(*_CELL_COLUMNS).agg(count("*").alias("size"))
    oversized = Lookup.of(cell_sizes.filter(size > spec.window + 1))
    if not oversized.table.count():
        return None
    cell_members = oversized.attach(keyed, _CELL_COLUMNS, ["node"]).filter(
        size.isNotNull()
    )
    return checkpoint(cell_members.select(*_CELL_COLUMNS, "node", "size"))


def _find_cell_links(
    cells: DataFrame, normalized: DataFrame, threshold: float
) -> DataFrame:
    """Return a spanning forest of each cell's linked pairs.

    Uses full-precision vectors, because quantized codes would leave too many pairs uncertain.
    """

    def compare_all_pairs(cell: pa.Table) -> pa.Table:
        matrix = _to_matrix(cell["unit"])
        forest = LocalForest(cell["node"].to_numpy())
        forest.link(*np.nonzero(np.triu(matrix @ matrix.T >= threshold, 1)))
        return pa.Table.from_batches([forest.links()])

    cell_vectors = cells.join(normalized.select("node", "unit"), "node")
    return checkpoint(
        cell_vectors.groupBy(*_CELL_COLUMNS).applyInArrow(
            compare_all_pairs, LINK_SCHEMA
        )
    )


def _merge_dense_components(
    roots: Lookup, normalized: DataFrame, dense_nodes: DataFrame, spec: ProjectionSpec
) -> Lookup:
    """Return the connected components after adding all links among ``dense_nodes``."""
    if not dense_nodes.count():
        return roots
    dense_df = roots.attach(
        normalized.join(dense_nodes.distinct(), "node"), ["node"], ["node"]
    )
    dense_df = partition_into_regions(
        checkpoint(dense_df.withColumn("root", coalesce("root", "node"))), spec
    )
    shard, partner = col("share"), col("partner")
    side_flags = [(shard <= partner).alias("left"), (shard >= partner).alias("right")]
    pair_key = [
        least(shard, partner).alias("low"),
        greatest(shard, partner).alias("high"),
    ]
    links = checkpoint(
        _build_shard_pairs(dense_df, spec)
        .select("width", "label", "root", "unit", *side_flags, *pair_key)
        .groupBy("width", "label", "low", "high")
        .applyInArrow(lambda table: _compare_shards(table, spec), LINK_SCHEMA)
    )
    if not links.count():
        return roots
    return connected_components(links.union(roots.table.select("node", "root")))


def partition_into_regions(dense_df: DataFrame, spec: ProjectionSpec) -> DataFrame:
    """Split each large label into overlapping regions so that every linked pair shares a region.

    A vector's primary region is that of its nearest center if it is within twice the threshold
    angle, and a fallback region otherwise. The vector is also replicated to every region that, by
    the triangle inequality, could be the primary region of a vector it links with.
    """
    label_keys = ["width", "label"]
    max_angle = acos(spec.threshold) + 1e-6

    def compute_membership(matrix: np.ndarray, centers: np.ndarray) -> np.ndarray:
        angles = np.arccos((matrix @ centers.T).clip(-1, 1))
        nearest = angles.min(axis=1, keepdims=True)
        return np.hstack(
            [
                nearest > 2 * max_angle,
                angles <= np.minimum(nearest, max_angle) + 2 * max_angle,
            ]
        )

    def select_centers(pivots: pa.Table) -> pa.Table:
        matrix, selected = _to_matrix(pivots["unit"]), []
        for i, vector in enumerate(matrix):
            if (matrix[selected] @ vector < cos(2 * max_angle)).all():
                selected.append(i)
        reduces_cost = (
            compute_membership(matrix, matrix[selected]).mean(axis=0) ** 2
        ).sum() < 1
        return pivots.take(selected) if reduces_cost else pivots.slice(0, 0)

    def assign_regions(table: pa.Table) -> pa.Table:
        # Sort so that region numbers are consistent across shards.
        table = table.sort_by("doc_id")
        matrix = _to_matrix(table["unit"])
        is_center = table["node"].is_null().to_numpy()
        row_indices, regions = np.nonzero(
            compute_membership(matrix[~is_center], matrix[is_center])
        )
        return pa.table(
            {"node": table["node"].drop_null().take(row_indices), "region": regions}
        )

    large_labels = Lookup.of(
        dense_df.groupBy(*label_keys).agg(_shares(spec)).filter("shares > 1")
    )
    if not large_labels.table.count():
        return dense_df
    df = large_labels.attach(dense_df, label_keys, ["node"]).filter("shares > 1")
    df = df.select(*label_keys, "node", "unit", "shares")
    pivots = hash_sample(df.withColumnRenamed("node", "doc_id"), _PIVOTS, label_keys)
    centers = checkpoint(
        pivots.groupBy(*label_keys).applyInArrow(select_centers, pivots.schema)
    )
    splittable = (
        Lookup.of(centers.groupBy(*label_keys).count())
        .attach(df, label_keys, ["node"])
        .dropna()
    )
    sharded = splittable.withColumn("share", pmod(xxhash64("node"), col("shares")))
    replicated_centers = centers.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    shards = sharded.unionByName(replicated_centers, allowMissingColumns=True).groupBy(
        *label_keys, "share"
    )
    assignments = shards.applyInArrow(assign_regions, "node long, region long").hint(
        "merge"
    )
    region_label = concat_ws(" ", zeroifnull("region"), "label")
    relabelled = dense_df.join(assignments, "node", "left").withColumn(
        "label", region_label
    )
    return checkpoint(relabelled.drop("region"))


def _shares(spec: ProjectionSpec) -> Column:
    """Build an aggregate for the shard count of a group of vectors with the same ``width``."""
    rows_per_shard = (
        spec.tile_rows * _SHARE_TILES / greatest(col("width") / _SHARE_WIDTH, lit(1))
    )
    return F.ceil(count("*") / rows_per_shard).alias("shares")


def _build_shard_pairs(dense_df: DataFrame, spec: ProjectionSpec) -> DataFrame:
    """Assign each vector a shard (``share``) in its label and replicate it per ``partner`` shard.

    A component larger than one shard gets dedicated shards, identified by ``mass``. These are paired
    with all other shards but not with each other, so the cost of a duplicate group stays linear.
    """
    num_shards = _shares(spec)
    label_keys = ["width", "label"]
    large_components = (
        dense_df.groupBy("width", "root").agg(num_shards).filter("shares > 1")
    )
    large_components = Lookup.of(
        large_components.select("root", col("root").alias("mass"))
    )
    df = large_components.attach(dense_df, ["root"], ["node"]).withColumn(
        "pool", struct(*label_keys, "mass")
    )
    shard_counts = df.groupBy("pool", *label_keys, "mass").agg(num_shards)

    shards = shard_counts.withColumn(
        "number", explode(sequence(lit(0), col("shares") - 1))
    )
    partners = shards.select(*label_keys, struct("mass", "number").alias("partner"))
    same_component = (col("mass") == col("partner.mass")).eqNullSafe(True)
    pairings = (
        shard_counts.join(partners, label_keys)
        .filter(~same_component)
        .groupBy("pool", "shares")
    )
    pairings = Lookup.of(pairings.agg(collect_list("partner").alias("partners")))
    shard = struct("mass", pmod(xxhash64("node"), col("shares")).alias("number"))
    df = pairings.attach(df, ["pool"], ["node"]).withColumn("share", shard)
    return df.withColumn("partner", explode("partners"))


def _compare_shards(table: pa.Table, spec: ProjectionSpec) -> pa.Table:
    """Return a spanning forest over the roots of all linked ``left`` and ``right`` rows.

    Candidates are pruned to those within a tile's radius plus the threshold angle of its centroid.
    A tile contained in a single component also skips that component's other members.
    """
    roots, root_index = np.unique(table["root"].to_numpy(), return_inverse=True)
    left, right = (np.flatnonzero(table[side].to_numpy()) for side in ("left", "right"))
    matrix = _to_matrix(table["unit"])
    forest = LocalForest(roots)
    right_vectors = matrix[right]
    max_angle = acos(spec.threshold) + 1e-6
    for tile in _cluster_into_tiles(matrix, left, root_index[left], spec):
        tile_vectors = matrix[tile]
        centroid = tile_vectors.sum(axis=0)
        centroid = (
            centroid / norm
            if (norm := np.linalg.norm(centroid)) > 1e-6
            else tile_vectors[0]
        )
        radius = np.arccos((tile_vectors @ centroid).clip(-1, 1)).max()
        candidates = right[
            np.arccos((right_vectors @ centroid).clip(-1, 1)) <= radius + max_angle
        ]
        if (root_index[tile] == root_index[tile[0]]).all():
            candidates = candidates[root_index[candidates] != root_index[tile[0]]]
        for start in range(0, len(candidates), spec.tile_rows):
            chunk = candidates[start : start + spec.tile_rows]
            linked = np.flatnonzero(tile_vectors @ matrix[chunk].T >= spec.threshold)
            forest.link(
                root_index[tile[linked // len(chunk)]],
                root_index[chunk[linked % len(chunk)]],
            )
    return pa.Table.from_batches([forest.links()])


def _cluster_into_tiles(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    components: np.ndarray,
    spec: ProjectionSpec,
) -> Iterator[np.ndarray]:
    """Yield tiles of row indices, grouped by large component or otherwise by nearest pivot."""
    if not len(row_indices):
        return
    cluster_ids = (
        matrix[row_indices] @ matrix[row_indices[:: spec.tile_rows // 2 + 1]].T
    ).argmax(axis=1)
    in_large_component = np.bincount(components)[components] > spec.tile_rows // 2
    cluster_ids[in_large_component] = -1 - components[in_large_component]
    for cluster_id in np.unique(cluster_ids):
        members = row_indices[cluster_ids == cluster_id]
        yield from np.array_split(members, ceil(len(members) / spec.tile_rows))


def _verify_pairs(
    pairs: DataFrame, normalized: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``certain`` pairs plus the uncertain ones that pass a full-precision check.

    A vector's pairs per pass are bounded by its windows and a tile, so the joins have no hot key.
    """
    others = normalized.select(
        col("node").alias("other"), col("unit").alias("other_unit")
    )
    uncertain = (
        pairs.filter(~col("certain"))
        .distinct()
        .join(normalized, "node")
        .join(others, "other")
    )
    verified = uncertain.filter(_dot(col("unit"), col("other_unit")) >= threshold)
    return (
        pairs.filter("certain").union(verified.select(*pairs.columns)).drop("certain")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _normalize_codes(codes: np.ndarray) -> np.ndarray:
    return codes / np.linalg.norm(codes.astype(float), axis=1, keepdims=True)


def _compute_sort_keys(
    passes: range, spec: ProjectionSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bit_weights = 1 << np.arange(_KEY_BITS)[::-1]
    for batch in batches:
        for dim in pc.unique(batch["width"]).to_pylist():
            rows = batch.filter(pc.equal(batch["width"], dim))
            matrix = _to_matrix(rows["unit"])
            codes = np.rint(
                127 * matrix / np.abs(matrix).max(axis=1, keepdims=True)
            ).astype("i1")
            angular_error = np.arccos(
                (matrix * _normalize_codes(codes)).sum(axis=1).clip(max=1)
            )
            columns = dict(zip(rows.column_names, rows.columns))
            columns["code"] = pa.array([code.tobytes() for code in codes])
            columns["slack"] = angular_error + 1e-6
            for pass_id in passes:
                rng = np.random.default_rng([spec.seed, pass_id])
                sign_bits = matrix @ rng.normal(size=(dim, _KEY_BITS)) > 0
                columns["key"] = sign_bits @ bit_weights
                columns["sweep"] = np.full(len(rows), pass_id, np.int32)
                yield pa.record_batch(columns).select([*_SORT_COLUMNS, "code", "slack"])


def _sweep_partition(
    spec: ProjectionSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's pairs, then its first and last window as boundary ``edge`` rows."""
    head = tail = None
    for batch in batches:
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        for pairs, is_certain in zip(_find_window_pairs(rows, spec), (True, False)):
            pair_columns = dict(zip(pairs.column_names, pairs.columns))
            yield _build_sweep_batch(
                batch.schema, **pair_columns, certain=np.full(len(pairs), is_certain)
            )
        if head is None or len(head) < spec.window:
            head = rows.slice(0, spec.window)
        tail = rows.slice(max(len(rows) - spec.window, 0))
    for boundary_id, rows in enumerate(
        [head, tail] if head else [], TaskContext.get().partitionId()
    ):
        yield _build_sweep_batch(
            rows.schema,
            seam=np.full(len(rows), boundary_id),
            edge=rows.to_struct_array(),
        )


def _build_sweep_batch(
    row_schema: pa.Schema, **arrays: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Build a batch matching ``_SWEEP_SCHEMA``, filling missing columns with nulls."""
    types = {
        "node": pa.int64(),
        "other": pa.int64(),
        "certain": pa.bool_(),
        "seam": pa.int32(),
    }
    schema = pa.schema(types | {"edge": pa.struct(row_schema)})
    num_rows = max(map(len, arrays.values()))
    columns = [
        arrays.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _find_window_pairs(
    batch: pa.RecordBatch, spec: ProjectionSpec
) -> list[pa.RecordBatch]:
    """Return a spanning forest of certain pairs, and uncertain pairs that could merge its trees."""
    nodes, node_index = np.unique(batch["node"].to_numpy(), return_inverse=True)
    labels = batch["label"].dictionary_encode().indices.to_numpy()
    angular_error = batch["slack"].to_numpy()
    forest = LocalForest(nodes)
    uncertain = []
    max_angle = acos(spec.threshold)
    min_cosine = cos(min(max_angle + 2 * angular_error.max(), pi))
    changes = np.diff(batch["sweep"].to_numpy()) | np.diff(batch["width"].to_numpy())
    boundaries = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
    for start, stop in zip(boundaries, boundaries[1:]):
        codes = np.frombuffer(b"".join(batch["code"][start:stop].to_pylist()), "i1")
        matrix = _normalize_codes(codes.reshape(stop - start, -1))
        for offset in range(0, len(matrix), _BLOCK_ROWS):
            cosines = (
                matrix[offset : offset + _BLOCK_ROWS]
                @ matrix[offset : offset + _BLOCK_ROWS + spec.window].T
            )
            candidates = np.nonzero(
                np.tril(np.triu(cosines >= min_cosine, 1), spec.window)
            )
            left, right = pairs = np.add(candidates, start + offset)
            margin = max_angle - np.arccos(cosines[candidates].clip(-1, 1))
            error_bound = angular_error[pairs].sum(axis=0)
            same_label = labels[left] == labels[right]
            forest.link(*node_index[pairs[:, same_label & (margin > error_bound)]])
            uncertain.append(
                node_index[pairs[:, same_label & (np.abs(margin) <= error_bound)]]
            )
    node, other = nodes[forest.unconnected(np.hstack(uncertain))]
    return [forest.links(), pa.record_batch({"node": node, "other": other})]


def _count_links(members: DataFrame, spec: ProjectionSpec) -> DataFrame:
    """Return ``node``, ``root`` and the exact degree (``n_links``) of every component member.

    Members within half the threshold angle of their component's centroid form its core. By the
    triangle inequality the core is a clique, so large duplicate groups need only a count. Only pairs
    with a non-core member are compared, tile by tile, and tiles return counts rather than pairs.
    """
    elements = members.select("root", posexplode("unit").alias("axis", "value"))
    axis_sums = elements.groupBy("root", "axis").agg(F.sum("value").alias("value"))
    sum_vector = sort_array(collect_list(struct("axis", "value")))["value"].alias(
        "axes"
    )
    centroids = (
        axis_sums.groupBy("root")
        .agg(sum_vector)
        .select("root", _l2_normalize(col("axes")).alias("centre"))
    )
    near_centroid = (
        _dot(col("unit"), col("centre")) > cos(acos(spec.threshold) / 2) + 1e-9
    )
    flagged = Lookup.of(centroids).attach(members, ["root"], ["node"])
    flagged = flagged.select(
        "root", "node", "unit", near_centroid.eqNullSafe(True).alias("core")
    )

    is_core = col("core")
    core_count = count_if("core")
    non_core_count = count_if(~col("core"))
    component_sizes = flagged.groupBy("root").agg(
        core_count.alias("n_core"),
        F.ceil(non_core_count / (_COUNTED_TILES * spec.tile_rows)).alias("rim_tiles"),
        F.ceil(core_count / (_COUNTED_TILES * spec.tile_rows)).alias("core_tiles"),
    )
    flagged = checkpoint(Lookup.of(component_sizes).attach(flagged, ["root"], ["node"]))
    non_core_tiles = col("rim_tiles")
    core_tiles = col("core_tiles")
    node_hash = xxhash64("node")
    tile_id = when(is_core, non_core_tiles + pmod(node_hash, core_tiles)).otherwise(
        pmod(node_hash, non_core_tiles)
    )
    partners = sequence(
        lit(0), when(is_core, non_core_tiles).otherwise(non_core_tiles + core_tiles) - 1
    )
    pairwise_counts = (
        flagged.filter(non_core_tiles > 0)
        .select(
            "root",
            "node",
            "unit",
            tile_id.alias("tile"),
            explode(partners).alias("partner"),
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy("root", "low", "high")
        .applyInArrow(
            lambda table: _compare_tiles(table, spec),
            "root long, node long, n_links long",
        )
    )
    clique_counts = flagged.filter(is_core).select(
        "root", "node", (col("n_core") - 1).alias("n_links")
    )
    return (
        pairwise_counts.union(clique_counts)
        .groupBy("node", "root")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _compare_tiles(table: pa.Table, spec: ProjectionSpec) -> pa.Table:
    matrix = _to_matrix(table["unit"])
    in_low_tile = pc.equal(table["tile"], table["low"]).to_numpy()
    counts = np.zeros(len(table), np.int64)
    same_tile = table["low"][0] == table["high"][0]
    left = np.flatnonzero(in_low_tile)
    right = np.flatnonzero(in_low_tile if same_tile else ~in_low_tile)
    for start in range(0, len(left), spec.tile_rows):
        tile = left[start : start + spec.tile_rows]
        candidates = right[start:] if same_tile else right
        linked = matrix[tile] @ matrix[candidates].T >= spec.threshold
        linked = np.triu(linked, 1) if same_tile else linked
        counts[tile] += linked.sum(axis=1)
        counts[candidates] += linked.sum(axis=0)
    return table.select(["root", "node"]).append_column("n_links", pa.array(counts))
