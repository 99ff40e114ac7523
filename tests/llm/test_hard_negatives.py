"""Tests for Strassen multiplication, top-k heaps and triplet mining, checked against naive references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.hard_negatives import MiningSpec, TopKHeaps, mine_hard_negatives
from panelcast.llm.strassen import multiply
from panelcast.llm.vector_blocks import quantize_vectors
from tests.llm.corpus import with_conflicting_columns
from tests.llm.vectors import (
    EMBEDDING_SCHEMA,
    make_edge_case_embeddings,
    reference_vectors,
    rank_neighbors,
)
from tests.support import assert_same_rows, run_sql

SIDES = st.integers(0, 13)


def reference_triplets(rows, spec):
    vectors = reference_vectors(rows, labelled=True)
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        neighbors, anchor_label = rank_neighbors(vectors, anchor), vectors[anchor][0]
        for positive, positive_score, _ in [
            entry for entry in neighbors if entry[2] == anchor_label
        ][: spec.positives]:
            low, high = (
                spec.min_percent * positive_score,
                spec.max_percent * positive_score,
            )
            candidates = [
                e
                for e in neighbors
                if e[2] != anchor_label and low <= 100 * e[1] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, positive_score, negative_score)
                for rank, (negative, negative_score, _) in enumerate(
                    candidates[: spec.negatives], start=1
                )
            ]
    return sorted(triplets)


def mine(spark, rows, spec=MiningSpec()):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    )
    vectors_df = quantize_vectors(embeddings_df, labelled=True).selectExpr(
        "*", "'extra' AS positives"
    )
    return sorted(
        mine_hard_negatives(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, spec
        ).collect()
    )


@settings(deadline=None)
@given(SIDES, SIDES, SIDES, st.integers(1, 4))
def test_multiply_is_exact_for_any_shape(n_rows, inner_dim, n_columns, leaf_size):
    rng = np.random.default_rng([n_rows, inner_dim, n_columns])
    left, right = (
        rng.integers(-(2**29), 2**29, shape)
        for shape in ((n_rows, inner_dim), (inner_dim, n_columns))
    )
    assert (
        multiply(left, right, leaf_size) == left.astype(object) @ right.astype(object)
    ).all()


def test_multiply_is_exact_when_partial_sums_overflow():
    diagonal = np.eye(8, dtype=np.int64) * 3_000_000_000
    assert (multiply(diagonal, diagonal, leaf=1) == diagonal * 3_000_000_000).all()


def test_merged_heaps_match_global_top_k():
    rng = np.random.default_rng(0)
    ids = rng.permutation(600)
    scores = rng.integers(0, 40, 600)
    merged_heaps = TopKHeaps(1, 7)
    for partition in np.array_split(np.arange(600), [3, 300]):
        partition_heaps = TopKHeaps(1, 7)
        partition_heaps.offer(
            scores[None, partition], ids[None, partition] % 2 == 0, ids[partition]
        )
        _, top_ids, top_scores = partition_heaps.entries()
        merged_heaps.offer(top_scores[None], np.ones((1, len(top_ids)), bool), top_ids)
    expected = sorted((-score, n) for n, score in zip(ids, scores) if n % 2 == 0)[:7]
    assert sorted((-score, n) for _, n, score in merged_heaps.entries().T) == expected


@pytest.mark.parametrize(
    "spec",
    [
        MiningSpec(),
        MiningSpec(
            2,
            3,
            -50,
            100,
            block_components=120,
            tile_anchors=5,
            tile_candidates=7,
            leaf=2,
        ),
    ],
    ids=["one block", "many blocks"],
)
def test_triplets_match_brute_force(spark, spec):
    rows = make_edge_case_embeddings()
    assert mine(spark, rows, spec) == reference_triplets(rows, spec) != []


def test_score_bounds_are_inclusive(spark):
    candidates = {
        1: (100, 0),
        2: (29, 1),
        3: (30, 1),
        4: (90, 1),
        5: (91, 1),
        6: (-100, 0),
        7: (-50, 1),
    }
    rows = [
        (0, [1 / 256], 0),
        *((n, [x / 256], label) for n, (x, label) in candidates.items()),
    ]
    assert mine(spark, rows) == [(0, 1, 1, 4, 100, 90), (0, 1, 2, 3, 100, 30)]


def test_score_bounds_do_not_overflow_for_large_scores(spark):
    rows = [(n, [8e6 - 3e5 * n], n % 2) for n in range(25)]
    assert mine(spark, rows) == reference_triplets(rows, MiningSpec()) != []


@pytest.mark.parametrize("labels", [[], [0], [0, 0], [0, 1]])
def test_returns_no_triplets_without_rows_positives_or_negatives(spark, labels):
    assert (
        mine(spark, [(n, [1.0 - n / 2], label) for n, label in enumerate(labels)]) == []
    )


def test_job_matches_equivalent_sql(spark, sample_dir):
    expected = run_sql(jobs.equivalent_sql(jobs.mined_triplets), sample_dir)
    assert_same_rows(jobs.mined_triplets(spark, sample_dir).toArrow(), expected)
