"""Tests for SimHash clustering and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from panelcast.llm.components import LINK_SCHEMA, connected_components
from panelcast.llm.simhash import (
    SimHashSpec,
    drop_near_duplicates,
    find_near_duplicate_links,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.graphs import find_connected_components

UINT64_MASK = (1 << 64) - 1


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_clusters_match_brute_force(spark, either_join):
    near_duplicates = [
        f"{generate_text(n % 3, 400)} {generate_text(n, n % 5)}" for n in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        *near_duplicates,
        generate_text(9, 30_000),
        generate_text(0, 400).upper(),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert len(set(expected.values())) < len(set(fingerprints.values()))

    rows = cluster_by_simhash(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    actual = sorted(row[:3] for row in rows)
    assert actual == [(n, f"{fingerprints[n]:016x}", expected[n]) for n in fingerprints]


@pytest.mark.parametrize(
    "spec",
    [
        SimHashSpec(tile_rows=16),
        SimHashSpec(segment_bits=8),
        SimHashSpec(max_distance=1),
    ],
    ids=["tiled", "wide_segments", "one_bit"],
)
def test_near_duplicate_links_yield_same_components_as_brute_force(spark, spec):
    rng = random.Random(1)
    values = [0, UINT64_MASK, 0x0123456789ABCDEF]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    pairs = find_near_duplicate_pairs(fingerprints, spec.max_distance)
    links = find_near_duplicate_links(
        spark.createDataFrame([(fp,) for fp in fingerprints], "node long"), spec
    ).collect()
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, pairs
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    links = [*zip(path, path[1:]), *((n, n + 1) for n in range(200, 260)), (7, 7)]
    links += [(999, leaf) for leaf in range(300, 900)] * 2
    roots = dict(
        connected_components(spark.createDataFrame(links, LINK_SCHEMA)).table.collect()
    )
    expected = find_connected_components(
        {node for link in links for node in link}, links
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = {name: generate_text(name, 50) for name in "abcd"}
    input_rows = [
        (5, "a"),
        (5, "a"),
        (3, "b"),
        (1, "b"),
        (9, "a"),
        (None, "c"),
        (7, "d"),
    ]
    docs = spark.createDataFrame(
        [(n, texts[name], None, None) for n, name in input_rows], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(docs)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        1,
        5,
        7,
        None,
    ]


def test_dedup_keeps_distinct_texts_with_duplicate_or_null_ids_in_any_order(
    spark, either_join
):
    a, b, c, d, e = (generate_text(name, 50) for name in "abcde")
    input_rows = [
        (1, a, "x"),
        (2, a, "x"),
        (2, b, "x"),
        (None, c, "x"),
        (None, d, "x"),
        (None, a, "x"),
    ]
    input_rows += [(3, e, "x"), (3, e, "y"), (3, f"{e} ", "x"), (3, f"{e} ", "y")]
    schema = "doc_id long, text string, `a.b` string"
    input_dfs = (
        spark.createDataFrame(rows, schema).coalesce(1)
        for rows in (input_rows, input_rows[::-1])
    )
    results = [set(drop_near_duplicates(docs).collect()) for docs in input_dfs]
    assert results[0] == results[1] and len(results[0]) == 5
    expected = {(1, a), (2, b), (None, c), (None, d), (3, e)}
    assert {(row.doc_id, row.text.strip()) for row in results[0]} == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
