"""Rule-based text quality checks, with host blocking based on per-host failure rates.

All checks are native Spark expressions. Texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.expressions import once
from panelcast.llm.selection import filter_by_keys, row_key
from panelcast.llm.shrinkage import Beta, compute_pooled_rate, estimate_prior_strength
from panelcast.llm.words import WORD_PATTERN, extract_words
from panelcast.operators.lookups import Lookup
from panelcast.sources.scratch import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting texts and blocking hosts.

    A text fails if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of them
    are in repeated n-grams of length ``window``. A host, identified by ``host_col``, is blocked if
    its failure rate exceeds ``max_host_rate`` with the given ``confidence``.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    host_col: str = "source"
    max_host_rate: float = 0.5
    confidence: float = 0.95


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text metrics, ``base_failed``, ``kept`` and host metrics for each row.

    Each host's failure rate is shrunk towards a beta prior fitted on all hosts, so a few failures
    don't block a small host. A document is kept unless it fails or its host is blocked.

    A null or empty text has no words and fails. Texts are processed without truncation in
    O(n log n) time. Documents with a null host are evaluated on their text alone. Duplicate rows
    are counted separately, a rate equal to its threshold passes, other columns are ignored, and
    empty input gives empty output.
    """
    return _apply_quality_rules(docs, rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the full rows that ``evaluate_quality`` keeps, even when ids are not unique."""
    key = row_key("text", rules.host_col)
    rejected_df = _apply_quality_rules(docs, rules, key.alias("key")).filter(
        ~col("kept")
    )
    return filter_by_keys(docs, key, rejected_df, "left_anti")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, *extra_cols: Column
) -> DataFrame:
    metrics = compute_text_metrics(col("text"), rules.window)
    host = col(rules.host_col).alias("host")
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    metrics_df = docs.select("doc_id", *extra_cols, host, inline(array(metrics)))
    metrics_df = checkpoint(metrics_df.withColumn("base_failed", failed))
    joined_df = Lookup.of(_evaluate_hosts(metrics_df, rules)).attach(
        metrics_df, ["host"], ["doc_id"]
    )
    blocked = coalesce("host_blocked", lit(False))
    return joined_df.select(
        *metrics_df.drop("host").columns,
        (~col("base_failed") & ~blocked).alias("kept"),
        "host",
        "host_failure_rate",
        blocked.alias("host_blocked"),
    )


def compute_text_metrics(text: Column, window: int) -> Column:
    """Return a struct of counts computed over the full text.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``;
    ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and
    ``n_repeat_words``, the words covered by repeated n-grams of length ``window``.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return once(extract_words(text), build_metrics)


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count words covered by repeated n-grams, skipping the sort if all n-gram hashes differ."""
    starts = sequence(lit(0), size(words) - window)
    hashes = transform(starts, lambda pos: xxhash64(F.slice(words, pos + 1, window)))

    def build_ngram(pos: Column) -> Column:
        ngram = concat_ws(" ", F.slice(words, pos + 1, window))
        return struct(ngram.alias("run"), pos.alias("at"))

    def find_repeat_offsets(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["run"].isin(
                get(ngrams, i - 1)["run"], get(ngrams, i + 1)["run"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(offsets: Column) -> Column:
        increments = transform(
            offsets, lambda pos, i: least(pos - get(offsets, i - 1), lit(window))
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    exact_count = once(
        once(sort_array(transform(starts, build_ngram)), find_repeat_offsets),
        count_covered_words,
    )
    return (
        when(size(words) <= window, 0)
        .when(once(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _evaluate_hosts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    counts_df = checkpoint(
        metrics_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count_if("base_failed").alias("bad"), F.count("*").alias("seen"))
    )
    prior = Beta(
        lit(compute_pooled_rate(counts_df)), lit(estimate_prior_strength(counts_df))
    )
    posterior = prior.updated(col("bad"), col("seen"))
    return counts_df.select(
        "host",
        posterior.mean.alias("host_failure_rate"),
        (posterior.lower_bound(rules.confidence) > rules.max_host_rate).alias(
            "host_blocked"
        ),
    )
