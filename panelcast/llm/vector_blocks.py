"""Integer quantization of vectors and blockwise cross joins for all-pairs comparison."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from panelcast.llm.words import index_within_groups
from panelcast.operators.ordering import get_top_k
from panelcast.sources.scratch import checkpoint

# Approximate number of components per block (32 MB). A task holds one block from each side.
BLOCK_COMPONENTS = 1 << 22

# The inner product of two vectors fits in a long if both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 2.0**62
_MIN_ROWS_PER_TASK = 2048


def quantize_vectors(
    df: DataFrame, scale: float = 256, labelled: bool = False
) -> DataFrame:
    """Quantize ``embedding`` to ``vector`` as floor(scale * x), returning one row per ``vec_id``.

    A row is dropped if its id or embedding is null, any component is null or non-finite, or its
    scaled norm is at least 2**31, where scores could overflow 64 bits. If ``labelled`` is set, the
    integer ``label`` is kept and rows with a null label are dropped. Rows that share an id are
    deduplicated by keeping the minimum. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    label_cols = [col("label").cast("long")] if labelled else []
    valid_df = df.filter(squared_norm < _MAX_SQUARED_LENGTH).select(
        col("vec_id").cast("long"),
        *label_cols,
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    min_row = F.min(struct(*valid_df.drop("vec_id").columns)).alias("row")
    return checkpoint(
        valid_df.dropna().groupBy("vec_id").agg(min_row).select("vec_id", "row.*")
    )


def limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` rows with the smallest ids among rows that differ only by id.

    Duplicates have equal scores and ties go to the smaller id, so the dropped rows can never appear
    in a top-k result. Large groups of duplicates are pruned map-side, before the shuffle.
    """
    return get_top_k(
        vectors, vectors.drop("vec_id").columns, ["vec_id"], k, "_copy"
    ).drop("_copy")


def cross_join_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Apply ``compare`` to every pair of a query block and a candidate block.

    Rows are hash-partitioned into blocks by their unique ids, so labels and clusters can't cause
    skew. Nothing is broadcast or collected. Either input may be empty. Both inputs are read twice.
    """
    _, num_query_blocks = _count_rows_and_blocks(queries, block_components)
    num_candidates, num_candidate_blocks = _count_rows_and_blocks(
        candidates, block_components
    )
    spark = queries.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        num_candidate_blocks,
        min(num_cores // num_query_blocks, num_candidates // _MIN_ROWS_PER_TASK),
    )
    num_tasks = max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def group_by_block_pair(
        df: DataFrame, first_pair_id: Column, num_pairs: int, step: int
    ) -> GroupedData:
        pair_ids = explode(
            sequence(first_pair_id, first_pair_id + (num_pairs - 1) * step, lit(step))
        )
        replicated = df.withColumn("_meeting", pair_ids)
        replicated = replicated.withColumn(
            "_task", (col("_meeting") % num_tasks).cast("int")
        )
        replicated = replicated.repartitionById(
            min(num_tasks, num_query_blocks * num_candidate_blocks), "_task"
        )
        return replicated.groupBy("_task", "_meeting")

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks))

    left = group_by_block_pair(
        queries,
        assign_block(num_query_blocks) * num_candidate_blocks,
        num_candidate_blocks,
        1,
    )
    right = group_by_block_pair(
        candidates.toDF(*candidates.columns),
        assign_block(num_candidate_blocks),
        num_query_blocks,
        num_candidate_blocks,
    )
    return left.cogroup(right).applyInArrow(
        lambda query_block, candidate_block: compare(query_block, candidate_block),
        schema,
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncating or zero-padding each to ``dim`` components."""
    vectors = (
        pc.list_slice(vectors, 0, dim) if get_max_dimension(vectors) > dim else vectors
    )
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def get_max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the maximum vector dimension, with a minimum of 1."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def select_top_k_per_group(
    group_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` rows, by descending score then ascending id."""
    order = np.lexsort((ids, -scores, group_ids))
    return order[index_within_groups(group_ids[order]) < k]


def _count_rows_and_blocks(
    vectors: DataFrame, block_components: int
) -> tuple[int, int]:
    num_rows, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    return num_rows, max(
        min(ceil(num_rows * (max_dim or 1) / block_components), num_rows), 1
    )
