"""Tests for source mixing: hand-computed targets and per-document copy counts."""

import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from panelcast.llm.mixing import (
    MixSpec,
    compute_document_sizes,
    mix_sources,
    compute_sampling_rates,
    count_sampled_words,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_conflicting_columns

MIX_SPEC = MixSpec(weights=(5, 2, 1), budget=1.5)


def make_corpus(spark, sizes):
    """Build enough ten-word documents to reach each source's word count in `sizes`."""
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(n, "word " * 10, None, source) for n, source in enumerate(sources)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def reference_copy_count(doc_id, rate, seed=42):
    id_hash = xxh64_intdigest(struct.pack("<q", doc_id), 42)
    seeded_hash = xxh64_intdigest(struct.pack("<q", seed), id_hash)
    return int(rate) + (seeded_hash / 2**64 < rate % 1)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights 5, 2, 1, 5 split 15,000 words. B and null hit their caps first. Of the remaining
    # 12,000, the second source would get 8,000, so it is also capped, leaving 6,000 for the third.
    sizes = {"B": 500, "Ａ": 3000, "\U0001f375": 5500, None: 1000}
    rates = compute_sampling_rates(
        compute_document_sizes(make_corpus(spark, sizes)), MIX_SPEC
    ).collect()
    assert {row.source: row.source_size for row in rates} == sizes
    targets = {row.source: row.target for row in rates}
    assert targets == pytest.approx(
        {"B": 1000, "Ａ": 6000, "\U0001f375": 6000, None: 2000}
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark, either_join):
    docs = with_conflicting_columns(
        make_corpus(spark, {"a": 2000, None: 2000, "unwanted": 2000})
    )
    spec = MixSpec({"a": 9, None: 1}, max_repeats=3)
    mixed_df = mix_sources(docs, spec)
    assert mixed_df.columns == docs.columns
    copy_counts = Counter((row.source, row.doc_id) for row in mixed_df.collect())
    for source, allowed, target in (
        ("a", {2, 3}, 540),
        (None, {1}, 60),
        ("unwanted", set(), 0),
    ):
        source_counts = [
            count for key, count in copy_counts.items() if key[0] == source
        ]
        # The sum of 200 Bernoulli trials with p = 0.3 or 0.7 has a standard deviation of 6.5.
        assert set(source_counts) == allowed and sum(source_counts) == pytest.approx(
            target, abs=3 * 6.5
        )
    rates = {"a": (range(200), 2.7), None: (range(200, 400), 0.3)}
    expected = {
        (name, n): reference_copy_count(n, rate)
        for name, (ids, rate) in rates.items()
        for n in ids
    }
    assert copy_counts == Counter(expected)
    repartitioned_rows = mix_sources(docs.repartition(5), spec).collect()
    assert (
        Counter((row.source, row.doc_id) for row in repartitioned_rows) == copy_counts
    )


def test_sampling_is_unbiased_by_document_length_or_null_id(spark):
    docs = spark.range(9000).selectExpr(
        "if(id % 3 = 2, NULL, id) AS doc_id",
        "string(id) || repeat(' word', array(99, 0, 1)[int(id % 3)]) AS text",
        "string(id div 9) AS source",
    )
    counts_df = count_sampled_words(docs, MixSpec((1,), budget=1.3))
    means = dict(
        counts_df.selectExpr("size", "taken / size AS n")
        .groupBy("size")
        .avg("n")
        .collect()
    )
    standard_error = (0.3 * 0.7 / 3000) ** 0.5
    assert means == pytest.approx({1: 1.3, 2: 1.3, 100: 1.3}, abs=3.5 * standard_error)


def test_handles_nulls_empty_texts_and_duplicate_rows(spark):
    rows = [(1, None, None, "blank"), (2, "", None, "a")]
    rows += [(None, "x\ty " * 50_000, None, "a")] * 2
    mixed_df = mix_sources(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), MixSpec((1,), budget=5)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {2: 2, None: 4}
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert Counter(count_sampled_words(docs, MixSpec((1,), budget=5)).collect()) == {
        (1, 0, 0, 0, 0): 1,
        (2, 0, 200_000, 400_000, 0): 1,
        (None, 100_000, 200_000, 400_000, 200_000): 2,
    }


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert mix_sources(documents(spark, []), MIX_SPEC).collect() == []
    assert count_sampled_words(documents(spark, []), MIX_SPEC).collect() == []
    for weights in ((), (1, -1)):
        with pytest.raises(ValueError):
            MixSpec(weights)
