"""Tests for near-duplicate embedding clustering, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from panelcast.llm.embedding_dedup import (
    ProjectionSpec,
    cluster_embeddings,
    partition_into_regions,
)
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import find_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(rng, unit_vectors, cosine):
    """Rotate each unit vector in a random direction to exactly the given cosine similarity."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def generate_clusters(rng, count, size, cosine, width):
    """Generate clusters around orthogonal axes, with intra-cluster similarity of about ``cosine``.

    Each member also gets a near-duplicate just above the similarity threshold.
    """
    axes = np.tile(np.eye(count), (2 * size, 1))
    noise = rng.normal(size=(count * size, width - count))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    noise = np.vstack(
        [noise, rotate_vectors(rng, noise, (0.931 - cosine) / (1 - cosine))]
    )
    return np.hstack([np.sqrt(cosine) * axes, np.sqrt(1 - cosine) * noise])


def brute_force_groups(unit_vectors):
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]


def collect_embedding_groups(spark, unit_vectors, spec):
    vectors_df = spark.createDataFrame(
        [(n, row, 0) for n, row in enumerate(unit_vectors.tolist())], EMBEDDING_SCHEMA
    )
    return sorted(cluster_embeddings(vectors_df, spec).collect())


def test_links_and_components_match_brute_force(spark, either_join):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(400, 48))
    near_threshold = base_vectors[:120] + 0.38 * rng.normal(size=(120, 48))
    dense_cluster = base_vectors[200] + rng.uniform(0, 0.4, (150, 1)) * rng.normal(
        size=(150, 48)
    )
    matrix = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            np.tile(base_vectors[300], (100, 1)),
        ]
    )
    labels = np.arange(len(matrix)) % 2

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]

    rows = zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    spec = ProjectionSpec(window=24, miss_rate=1e-6, passes_at_once=10, tile_rows=20)
    groups_df = cluster_embeddings(spark.createDataFrame(rows, EMBEDDING_SCHEMA), spec)
    assert sorted(groups_df.collect()) == expected


def test_distinguishes_pairs_just_above_and_below_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for label in range(40):
        cosine = 0.93 + (1e-10 if label % 2 else -1e-10)
        base, orthogonal = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * label, base.tolist(), label),
            (2 * label + 1, rotated.tolist(), label),
        ]
    actual = sorted(
        cluster_embeddings(spark.createDataFrame(rows, EMBEDDING_SCHEMA)).collect()
    )
    assert [row.n_links for row in actual] == [0, 0, 1, 1] * 20


def test_runs_enough_passes_for_anisotropic_embeddings(spark):
    rng = np.random.default_rng(2)
    axis = 1.6 * rng.normal(size=128)
    noise = rng.normal(size=(700, 128))
    matrix = axis + np.vstack(
        [noise, 0.78 * noise + 0.62 * rng.normal(size=noise.shape)]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = ((unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1).tolist()
    vectors_df = spark.createDataFrame(
        [(n, row, 0) for n, row in enumerate(matrix.tolist())], EMBEDDING_SCHEMA
    )
    groups_df = cluster_embeddings(
        vectors_df, ProjectionSpec(window=4, passes_at_once=64)
    )
    assert [row.n_links for row in sorted(groups_df.collect())] == expected


def test_finds_all_links_in_highly_anisotropic_embeddings(spark):
    unit_vectors = generate_clusters(
        np.random.default_rng(3), count=1, size=1500, cosine=0.9, width=512
    )
    assert collect_embedding_groups(
        spark, unit_vectors, ProjectionSpec(window=1, passes_at_once=64)
    ) == brute_force_groups(unit_vectors)


@pytest.mark.parametrize("tile_rows", [32, 1024])
def test_finds_all_links_in_dense_well_separated_clusters(spark, tile_rows):
    unit_vectors = generate_clusters(
        np.random.default_rng(4), count=8, size=150, cosine=0.88, width=256
    )
    spec = ProjectionSpec(window=2, passes_at_once=64, tile_rows=tile_rows)
    assert collect_embedding_groups(spark, unit_vectors, spec) == brute_force_groups(
        unit_vectors
    )


def test_regions_separate_clusters_and_colocate_linked_pairs(spark):
    clustered = generate_clusters(
        np.random.default_rng(6), count=6, size=100, cosine=0.88, width=64
    )
    # Add a cycle of linked vectors that passes through the first two clusters and empty space.
    angles = np.linspace(0, 2 * np.pi, 60)[:, None]
    unit_vectors = np.vstack(
        [clustered, np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]]
    )
    rows = [(n, 64, "a", vector) for n, vector in enumerate(unit_vectors.tolist())]
    vectors_df = spark.createDataFrame(
        rows, "node long, width int, label string, unit array<double>"
    )
    regions = [set() for _ in unit_vectors]
    for row in partition_into_regions(
        vectors_df, ProjectionSpec(tile_rows=4)
    ).collect():
        regions[row.node].add(row.label)
    assert all(
        regions[i] & regions[j]
        for i, j in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
    )
    assert sum(bool(regions[5] & node_regions) for node_regions in regions) == 200


def test_finds_links_at_boundary_of_near_duplicate_cluster(spark, either_join):
    rng = np.random.default_rng(5)
    centroid = np.eye(128)[:1]
    near_duplicates = rotate_vectors(rng, centroid.repeat(1200, axis=0), 0.995)
    unit_vectors = np.vstack(
        [near_duplicates, rotate_vectors(rng, centroid.repeat(100, axis=0), 0.9245)]
    )
    expected = brute_force_groups(unit_vectors)
    assert sum(0 < n_links < 10 for _, n_links, *_ in expected) > 50
    spec = ProjectionSpec(window=4, passes_at_once=64, tile_rows=32)
    assert collect_embedding_groups(spark, unit_vectors, spec) == expected


def test_link_counts_are_exact_for_component_spanning_multiple_blocks(spark):
    angles = np.linspace(0, 3, 150)
    unit_vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    assert collect_embedding_groups(
        spark, unit_vectors, ProjectionSpec(window=150, tile_rows=3)
    ) == brute_force_groups(unit_vectors)


def test_cell_bits_is_maximum_allowed_by_miss_rate():
    spec = ProjectionSpec()
    for passes in (1, 2, 14, 46, 1000):
        bits = spec.cell_bits(passes)
        miss_rates = [
            (1 - spec.same_bit**length) ** passes for length in (bits, bits + 1)
        ]
        assert miss_rates[0] <= spec.miss_rate < miss_rates[1]


def test_duplicates_across_tasks_form_one_component(spark):
    duplicates_df = spark.range(500).selectExpr(
        "id AS vec_id", "array(1d, 2d) AS embedding", "0 AS label"
    )
    groups_df = cluster_embeddings(duplicates_df, ProjectionSpec(window=1, passes=1))
    assert groups_df.select("n_links", "component_id").distinct().collect() == [
        (499, 0)
    ]


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    unlinked_rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unlinked_rows += [
        (200, [1.0, 1.0], None),
        (201, [1.0, 1.0], None),
        (202, [1.0, 1.0], 2),
    ]
    unlinked_rows += [(203, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    linked_rows = [
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (4, [1e-300] * 2, 1),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(unlinked_rows + linked_rows, EMBEDDING_SCHEMA)
    )
    expected = [(n, 0, n, True) for n, *_ in unlinked_rows] + [
        (n, 2, 2, n == 2) for n, *_ in linked_rows
    ]
    actual = map(tuple, cluster_embeddings(vectors_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert cluster_embeddings(vectors_df.limit(0)).collect() == []


def test_pass_count_increases_with_label_size():
    passes = [ProjectionSpec().passes_for(10**power) for power in (2, 4, 6, 9)]
    assert passes[0] == 1 and passes == sorted(set(passes)) and passes[-1] < 200
