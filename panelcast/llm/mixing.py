"""Upsample and downsample documents so that each source reaches its target share of words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.words import word_count
from panelcast.operators.lookups import Lookup, get_unused_column_name
from panelcast.operators.ordering import add_row_index
from panelcast.sources.scratch import checkpoint


@dataclass(frozen=True)
class MixSpec:
    """Configuration for the target mix of sources.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    cyclically to the sources in code point order, nulls last. The total target is ``budget`` times
    the corpus word count, with each source capped at ``max_repeats`` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not self.weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(f"{self} needs weights and no negative values")


def mix_sources(docs: DataFrame, spec: MixSpec) -> DataFrame:
    """Resample the input rows to match the target mix, preserving all columns.

    A document is emitted floor(rate) times, plus once more if its id's hash is below the fractional
    part of its source's rate. Each source therefore meets its target in expectation, with less
    error the more documents it has. Results are deterministic regardless of partitioning.

    Null is treated as a regular source. A null or empty text has size 0 and is sampled at its
    source's rate; a source with no words is dropped. Long texts are never truncated. Rows with
    duplicate ids all count and share one hash; if the id is null, the text is hashed instead.
    Sources of equal weight and size get equal rates, and a hash equal to the fractional part adds
    no copy. Empty input gives empty output.
    """
    mix_col = get_unused_column_name(docs, "mix")
    return resample_rows(
        docs,
        compute_sampling_rates(compute_document_sizes(docs), spec),
        mix_col,
        _draw(spec),
    ).drop(mix_col)


def count_sampled_words(docs: DataFrame, spec: MixSpec) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for each input row.

    ``taken`` is the total word count across all copies of the row that ``mix_sources`` emits.
    """
    row_id = monotonically_increasing_id().alias("row")
    sizes = compute_document_sizes(docs, _draw(spec).alias("draw"), row_id)
    sampled = resample_rows(
        sizes, compute_sampling_rates(sizes, spec), "mix", col("draw"), keep_all=True
    )
    columns = ["doc_id", "size", "mix.source_size", "mix.target"]
    sampled_words = (count("mix.copy") * col("size")).alias("taken")
    return sampled.groupBy("row", *columns).agg(sampled_words).drop("row")


def compute_document_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Checkpoint and return ``doc_id``, ``source``, the ``size`` in words and ``extra_cols``."""
    size = word_count(col("text")).alias("size")
    return checkpoint(docs.select("doc_id", "source", size, *extra_cols))


def compute_sampling_rates(sizes: DataFrame, spec: MixSpec) -> DataFrame:
    """Return ``source_size``, the ``target`` word count and the sampling ``rate`` per source."""
    totals = checkpoint(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weighted = _with_weights(totals, spec.weights)
    size = col("source_size")
    target = _target(weighted, spec)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return weighted.select("source", size, target.alias("target"), rate.alias("rate"))


def resample_rows(
    df: DataFrame,
    rates: DataFrame,
    stats_col: str,
    random_value: Column,
    keep_all: bool = False,
) -> DataFrame:
    """Emit one row per copy, with a struct ``stats_col`` of source statistics and ``copy`` index.

    With ``keep_all``, a document that is not sampled still produces one row, with a null ``copy``.
    """
    stats = col(stats_col)
    copy_col = get_unused_column_name(df, "copy")
    base_copies = floor(stats["rate"])
    n_copies = base_copies + (random_value < stats["rate"] - base_copies).cast("long")
    copy_indices = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    explode = explode_outer if keep_all else F.explode
    sampled = _join_source_stats(df, rates, stats_col).withColumn(
        copy_col, explode(copy_indices)
    )
    return sampled.withColumn(stats_col, stats.withField("copy", col(copy_col))).drop(
        copy_col
    )


def _draw(spec: MixSpec) -> Column:
    """Hash each document to a deterministic, uniformly distributed value in [0, 1)."""
    fallback_text = when(isnull("doc_id"), col("text"))
    hashed = xxhash64("doc_id", fallback_text, lit(spec.seed).cast("long"))
    return shiftrightunsigned(hashed, 11) / float(1 << 53)


def _join_source_stats(
    df: DataFrame, source_stats: DataFrame, stats_col: str
) -> DataFrame:
    """Add per-source statistics as a struct. The join key is a struct to make it null-safe."""
    key = get_unused_column_name(df, "source")
    stats = struct(*source_stats.drop("source").columns)
    lookup = Lookup.of(
        source_stats.select(struct("source").alias(key), stats.alias(stats_col))
    )
    return lookup.attach(df.withColumn(key, struct("source")), [key], ["doc_id"]).drop(
        key
    )


def _with_weights(
    totals: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return totals.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = add_row_index(
        totals.withColumn("last", source.isNull()), ["last", "source"], "place"
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(col("place") % len(weights)).cast("int")]
    )


def _target(weighted: DataFrame, spec: MixSpec) -> Column:
    """Compute target word counts by water-filling, redistributing the excess of capped sources."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(spec.max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight, n_capped = weighted.agg(
            F.sum(size),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return least(weight * words_per_weight, cap)
        words_per_weight = (
            spec.budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped
