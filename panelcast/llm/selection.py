"""Filter and sample documents by compact keys to minimize shuffling of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from panelcast.operators.lookups import broadcast_if_small, get_unused_column_name
from panelcast.operators.ordering import get_top_k


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and content column hashes to distinguish rows sharing an id.

    Keys sort by id, with nulls last, and then by the hashes.
    """
    hashes = [xxhash64(name).alias(f"hash_{i}") for i, name in enumerate(content_cols)]
    return struct(isnull("doc_id").alias("no_id"), col("doc_id"), *hashes)


def filter_by_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep ('left_semi') or drop ('left_anti') documents whose key is in ``keys_df.key``."""
    key_col = get_unused_column_name(docs, "listed")
    distinct_keys_df = broadcast_if_small(
        keys_df.select(col("key").alias(key_col)).distinct()
    )
    return docs.join(distinct_keys_df, key == col(key_col), how)


def hash_sample(df: DataFrame, size: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the ``size`` distinct rows per group with the smallest ``doc_id`` hashes.

    Null ids are dropped. Rows are prefiltered by a hash threshold derived from the group's
    approximate distinct id count, with a safety margin. Only about ``2 * size`` rows per group are
    shuffled together, regardless of how the group is partitioned or how often rows are duplicated.
    """
    id_hash = xxhash64("doc_id")
    df = df.dropna(subset="doc_id")
    keyed_df = df.withColumn("_group", struct(lit(0), *group_cols))
    n_ids = approx_count_distinct("doc_id").alias("_ids")
    is_candidate = id_hash / 2.0**64 + 0.5 <= (2 * size + 100) / col("_ids")
    candidates_df = keyed_df.join(
        broadcast_if_small(keyed_df.groupBy("_group").agg(n_ids)), "_group"
    ).filter(is_candidate)
    candidates_df = candidates_df.select(*df.columns).distinct()
    if not group_cols:
        return candidates_df.orderBy(id_hash, "doc_id").limit(size)
    return get_top_k(
        candidates_df, group_cols, [id_hash, "doc_id"], size, "_place"
    ).drop("_place")
